-- All that the blame rule finds in the sliding hours.
WITH scoped AS (SELECT *, window_end AS scope, false AS tolerant FROM windowed_records)
SELECT scope AS window_end, kind, entity, suspects, parent FROM $two_stage_blame(scoped)
