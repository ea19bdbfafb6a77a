-- uses: public_features_export, feature_boxes
select public_features_export.*
from public_features_export join feature_boxes using (layer, feature_id)
where xmin <= -159.8 and xmax >= -160.0 and ymin <= 24.2 and ymax >= 24.0
