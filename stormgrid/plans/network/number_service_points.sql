select
    service_point_id,
    row_number() over (order by service_point_id) as serial_number,
    printf('ACCT-%07d', serial_number) as new_account,
    account_number
from service_points
