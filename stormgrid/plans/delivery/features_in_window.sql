-- uses: stored_features
select layer, feature_id, min(x) as xmin, min(y) as ymin, max(x) as xmax, max(y) as ymax
from (select layer, feature_id, unnest(vertices, recursive := true) from stored_features)
group by layer, feature_id
having xmin <= -159.8 and xmax >= -160.0 and ymin <= 24.2 and ymax >= 24.0
