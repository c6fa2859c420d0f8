WITH profiles AS (
    SELECT 'stores' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stores)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'promotions' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM promotions)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'store_sales' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM store_sales)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'inventory_snapshots' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM inventory_snapshots)
        ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS n_rows, value[1] - value[2] AS n_null, value[3] AS n_distinct
FROM profiles
