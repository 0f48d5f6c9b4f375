-- All relations and functions with the name of their kind.
SELECT object_id, owner_name, object_name, schema_name,
    MAP {
        'r': 'Table', 'i': 'Index', 'S': 'Sequence', 'v': 'View', 'm': 'Materialized View',
        'c': 'Type', 't': 'TOAST', 'f': 'Foreign Table', 'p': 'Function'
    }[kind_code] AS kind_name
FROM catalog_object
WHERE kind_code <> 'n'
