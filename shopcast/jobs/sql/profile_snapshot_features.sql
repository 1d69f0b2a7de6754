-- Training snapshot labels and features beside the profile indicators, one row per profile user.
WITH snap AS (
{{training_snapshot}}
), prof AS (
{{user_profile_features}}
)
SELECT snap.*, prof.* EXCLUDE (user_id)
FROM snap
JOIN prof ON prof.user_id = snap.user_id
