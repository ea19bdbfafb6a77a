-- uses: feature_boxes
select request_id, asked.layer, count(feature_id) as features
from (select distinct request_id, layer, bbox from map_requests) as asked
left join feature_boxes as box
    on box.layer = asked.layer
    and bbox.xmin <= bbox.xmax and bbox.ymin <= bbox.ymax
    and not (isnan(bbox.xmin) or isnan(bbox.ymin) or isnan(bbox.xmax) or isnan(bbox.ymax))
    and box.xmin <= bbox.xmax and box.xmax >= bbox.xmin
    and box.ymin <= bbox.ymax and box.ymax >= bbox.ymin
where bbox is not null and asked.layer in ('outages_public', 'feeders_public')
group by request_id, asked.layer
