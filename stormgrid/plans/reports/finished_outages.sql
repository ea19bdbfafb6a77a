-- The restored outages whose duration makes sense, with that duration.
select *, epoch_us(restored_at) - epoch_us(started_at) as micros
from outages
where status = 'restored' and restored_at > started_at
