SELECT * EXCLUDE changed_at FROM {{catalog/catalog_changes}}
