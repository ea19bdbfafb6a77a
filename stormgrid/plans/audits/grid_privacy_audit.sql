with shown as (
    select
        round_even(geom.x / 2e-3, 0)::bigint as grid_x,
        round_even(geom.y / 2e-3, 0)::bigint as grid_y,
        count(*) as active_outages
    from outages
    where status = 'active'
    group by all
)
select
    grid_x, grid_y, active_outages,
    count(geom) as service_points,
    count(distinct geom) as premises,
    premises = 1 as identifiable
from shown
left join service_points
    on round_even(geom.x / 2e-3, 0) = grid_x and round_even(geom.y / 2e-3, 0) = grid_y
group by grid_x, grid_y, active_outages
