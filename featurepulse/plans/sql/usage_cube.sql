-- Events and distinct users by platform, app version and feature, with every subtotal.
SELECT GROUPING(platform) = 1 AS all_platforms, GROUPING(app_version) = 1 AS all_versions, GROUPING(feature_id) = 1 AS all_features,
  platform, app_version, feature_id, COUNT(*)::BIGINT AS events, COUNT(DISTINCT user_id)::BIGINT AS users
FROM usage_events GROUP BY CUBE (platform, app_version, feature_id)
HAVING GROUPING(feature_id) = 1 OR feature_id IS NOT NULL
