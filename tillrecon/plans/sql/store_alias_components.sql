WITH RECURSIVE
nodes AS (SELECT DISTINCT store FROM master_map WHERE store IS NOT NULL AND store <> '0x2a'),
star AS (
    SELECT store, min(store) OVER (PARTITION BY sheet_no, map_key) AS hub
    FROM master_map WHERE store IS NOT NULL AND store <> '0x2a' AND map_key IS NOT NULL
    UNION
    SELECT store, min(store) OVER (PARTITION BY lower(regexp_replace(store, '^\s+|\s+$', '', 'g'))) FROM nodes
),
edges AS (SELECT store AS a, hub AS b FROM star UNION SELECT hub, store FROM star),
reach(store, other) AS (
    SELECT store, store FROM nodes
    UNION
    SELECT r.store, e.b FROM reach r JOIN edges e ON e.a = r.other
),
comp AS (SELECT store, min(other) AS component FROM reach GROUP BY store)
SELECT store, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
