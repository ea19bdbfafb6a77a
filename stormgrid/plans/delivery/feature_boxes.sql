-- The bounding box of every stored and every public feature.
-- uses: stored_features, public_features
with every_vertex as (
    select layer, feature_id, unnest(vertices, recursive := true) from stored_features
    union all
    select layer, feature_id, unnest(vertices, recursive := true) from public_features
)
select layer, feature_id, min(x) as xmin, min(y) as ymin, max(x) as xmax, max(y) as ymax
from every_vertex
group by layer, feature_id
