WITH cheapest AS (
    SELECT DISTINCT ON (from_warehouse, to_warehouse, transit_days)
           from_warehouse, to_warehouse, transit_days, rate_id,
           freight_per_unit::DECIMAL(18, 4) AS freight
    FROM freight_rates
    ORDER BY freight, rate_id
),
ways AS (
    SELECT from_warehouse, to_warehouse, transit_days, freight, [rate_id] AS ids FROM cheapest
    UNION ALL
    SELECT a.from_warehouse, b.to_warehouse, a.transit_days + b.transit_days,
           a.freight + b.freight, [a.rate_id, b.rate_id]
    FROM cheapest a JOIN cheapest b ON a.to_warehouse = b.from_warehouse
),
per_day AS (
    SELECT DISTINCT ON (from_warehouse, to_warehouse, transit_days) *
    FROM ways
    WHERE from_warehouse <> to_warehouse
    ORDER BY freight, len(ids), ids
)
SELECT from_warehouse, to_warehouse, transit_days, freight::DOUBLE AS freight_per_unit,
       len(ids) AS legs, array_to_string(ids, ',') AS rate_ids
FROM per_day own
WHERE NOT EXISTS (
    FROM per_day rival
    WHERE rival.from_warehouse = own.from_warehouse AND rival.to_warehouse = own.to_warehouse
      AND rival.transit_days < own.transit_days AND rival.freight <= own.freight
)
