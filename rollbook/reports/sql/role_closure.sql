-- Every other role that each role holds, with the length of the shortest chain.
WITH RECURSIVE chains(member_name, granted_name, visited) AS (
    SELECT DISTINCT member_name, member_name, [member_name] FROM role_edge
    UNION
    SELECT chains.member_name, e.granted_name, list_append(visited, e.granted_name)
    FROM chains JOIN role_edge e ON e.member_name = chains.granted_name
    WHERE NOT list_contains(visited, e.granted_name)
)
SELECT member_name, granted_name, (min(len(visited)) - 1)::INT AS depth
FROM chains
WHERE member_name <> granted_name
GROUP BY ALL
