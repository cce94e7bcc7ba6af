-- The rows of `sent` with `utc_time`, the time that their event_time text names, if any.
SELECT *, CASE WHEN regexp_full_match(event_time,
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
          THEN try_cast(regexp_replace(event_time, '(Z|[+-]\d\d:\d\d)\z', '') AS TIMESTAMP)
               - to_minutes(CASE event_time[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                            * coalesce(try_cast(event_time[-5:-4] AS INT) * 60 + try_cast(event_time[-2:] AS INT), 0))
          END AS utc_time
FROM sent
