WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source),
-- The words per unit of weight if all sources that fill up sooner are at their caps.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER sooner - source_size))
           / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS level
    FROM sources WINDOW sooner AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
