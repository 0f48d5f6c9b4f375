-- Where each object ends up when the hand-overs are made one at a time.
WITH RECURSIVE hand_overs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY request_id) AS turn, role_name, new_owner AS heir
    FROM $drop_roles WHERE status = 'dropped' AND disposition IN ('assign', 'xfer')
), steps(turn, old_owner, new_owner, moves) AS (
    SELECT DISTINCT 0::BIGINT, owner_name, owner_name, 0 FROM catalog_object
    UNION ALL
    SELECT h.turn, old_owner, if(new_owner = role_name, heir, new_owner),
        moves + (new_owner = role_name AND heir <> role_name)::INT
    FROM steps JOIN hand_overs h ON h.turn = steps.turn + 1
)
SELECT object_id, old_owner, new_owner, moves
FROM catalog_object JOIN steps ON old_owner = owner_name
WHERE turn = (SELECT count(*) FROM hand_overs)
