WITH items AS (
    SELECT *, (l_shipdate, l_orderkey, l_linenumber) > (TIMESTAMP '1998-01-01', 9000, 3) AS is_above
    FROM lineitem
    WHERE l_shipdate IS NOT NULL AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
SELECT l_orderkey, l_linenumber, l_shipdate, l_partkey, l_suppkey, l_quantity, l_extendedprice,
       CASE WHEN NOT bool_or(is_above) OVER item THEN 'kept'
            WHEN bool_and(is_above) OVER item THEN 'inserted' ELSE 'updated' END AS outcome
FROM items
WINDOW item AS (PARTITION BY l_orderkey, l_linenumber)
QUALIFY row_number() OVER (
    item ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST,
                  l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST) = 1
