SELECT medicine_id,
       row_number() OVER (ORDER BY md5('42:sample:' || medicine_id)[:8], medicine_id)
           AS sample_rank,
       name
FROM medicines
QUALIFY sample_rank <= 5000
