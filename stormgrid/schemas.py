"""Explicit schemas, primary keys and foreign keys for every table. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WGS84 = 4326
WEB_MERCATOR = 3857

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
POINT = StructType([StructField("x", DOUBLE), StructField("y", DOUBLE)])
LINE = ArrayType(POINT)
BOX = StructType(
    [StructField(bound, DOUBLE) for bound in ("xmin", "ymin", "xmax", "ymax")]
)

# Internal column in which the warehouse stores each line's bounding box.
BBOX_COLUMN = "_box"


class Period(NamedTuple):
    """Partitioning of a timestamp column into ``length``-second intervals from the Unix epoch."""

    column: str
    length: int


DAY_SECONDS = 24 * 60 * 60
START_MONTH_PERIOD = Period("started_at", 30 * DAY_SECONDS)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and constraints.

    ``required`` columns are non-nullable. ``parent`` is the table referenced by a foreign key with
    the same name as its primary key. A column omitted on insert takes its value from ``defaults``,
    or the insert timestamp if it is listed in ``stamped``. Continuously growing tables are
    partitioned into one directory per ``period``.
    """

    name: str
    columns: Mapping[str, DataType]
    key: str | None = None
    required: tuple[str, ...] = ()
    parent: Table | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamped: tuple[str, ...] = ()
    period: Period | None = None

    @property
    def geometry_type(self) -> str | None:
        if "geom" not in self.columns:
            return None
        return "LineString" if self.columns["geom"] == LINE else "Point"

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != "geom"]

    @property
    def schema(self) -> StructType:
        geom_metadata = {"geometry_type": self.geometry_type, "srid": WGS84}
        return StructType(
            [
                StructField(
                    name, data_type, metadata=geom_metadata if name == "geom" else None
                )
                for name, data_type in self.columns.items()
            ]
        )


SUBSTATIONS = Table(
    "substations",
    dict(substation_id=TEXT, name=TEXT, voltage_class=TEXT, geom=POINT),
    key="substation_id",
    required=("substation_id", "geom"),
)
FEEDERS = Table(
    "feeders",
    dict(
        feeder_id=TEXT,
        substation_id=TEXT,
        voltage_class=TEXT,
        phase=TEXT,
        customers_served=INT,
        last_edited=TIMESTAMP,
        geom=LINE,
    ),
    key="feeder_id",
    required=("feeder_id", "last_edited", "geom"),
    parent=SUBSTATIONS,
    stamped=("last_edited",),
)
DEVICES = Table(
    "devices",
    dict(device_id=TEXT, feeder_id=TEXT, device_type=TEXT, geom=POINT),
    key="device_id",
    required=("device_id", "geom"),
    parent=FEEDERS,
)
SERVICE_POINTS = Table(
    "service_points",
    dict(
        service_point_id=TEXT,
        device_id=TEXT,
        account_number=TEXT,
        customer_name=TEXT,
        geom=POINT,
    ),
    key="service_point_id",
    required=("service_point_id", "geom"),
    parent=DEVICES,
)
OUTAGES = Table(
    "outages",
    dict(
        outage_id=TEXT,
        feeder_id=TEXT,
        status=TEXT,
        cause_category=TEXT,
        crew_notes=TEXT,
        started_at=TIMESTAMP,
        est_restoration=TIMESTAMP,
        restored_at=TIMESTAMP,
        customers_affected=INT,
        geom=POINT,
    ),
    key="outage_id",
    required=("outage_id", "status", "started_at", "geom"),
    parent=FEEDERS,
    defaults={"status": "active"},
    stamped=("started_at",),
    period=START_MONTH_PERIOD,
)

OUTAGES_PUBLIC = Table(
    "outages_public",
    dict(
        outage_id=TEXT,
        status=TEXT,
        cause_category=TEXT,
        started_at=TIMESTAMP,
        est_restoration=TIMESTAMP,
        customers_band=TEXT,
        geom=POINT,
    ),
    key="outage_id",
    required=("outage_id",),
    period=START_MONTH_PERIOD,
)
FEEDERS_PUBLIC = Table(
    "feeders_public",
    dict(
        feeder_id=TEXT,
        voltage_class=TEXT,
        customers_band=TEXT,
        last_edited=TIMESTAMP,
        geom=LINE,
    ),
    key="feeder_id",
    required=("feeder_id",),
)

SYNC_LOG = Table(
    "sync_log",
    dict(
        run_id=LONG,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        source=TEXT,
        rows_upserted=INT,
        status=TEXT,
    ),
    key="run_id",
    required=("run_id", "started_at", "source", "status"),
    defaults={"status": "running"},
    stamped=("started_at",),
)
SYNC_RUNS = Table(
    "sync_runs",
    dict(
        poll_id=LONG,
        source=TEXT,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        succeeded=BooleanType(),
        rows_upserted=INT,
        status=TEXT,
    ),
    key="poll_id",
    defaults={"status": "running"},
    period=Period("started_at", DAY_SECONDS),
)

_PAGE_COLUMNS = dict(
    poll_id=LONG,
    source=TEXT,
    fetched_at=TIMESTAMP,
    result_offset=INT,
    http_status=INT,
    body=TEXT,
)
OUTAGE_PAGES = Table("outage_pages", _PAGE_COLUMNS)
FEEDER_PAGES = Table("feeder_pages", _PAGE_COLUMNS)

OUTAGE_UPDATES = Table(
    "outage_updates",
    dict(
        update_id=LONG,
        received_at=TIMESTAMP,
        edited_at=TIMESTAMP,
        outage_id=TEXT,
        feeder_id=TEXT,
        status=TEXT,
        cause_category=TEXT,
        crew_notes=TEXT,
        started_at=TIMESTAMP,
        est_restoration=TIMESTAMP,
        customers_affected=INT,
        lon=DOUBLE,
        lat=DOUBLE,
    ),
)
REJECTED_UPDATES = Table(
    "outage_updates_rejected",
    dict(OUTAGE_UPDATES.columns, reason=TEXT),
    key="update_id",
    period=Period("received_at", DAY_SECONDS),
)

SERVED_FEATURES = Table(
    "served_features",
    dict(
        endpoint=TEXT,
        layer=TEXT,
        geometry_type=TEXT,
        srid=INT,
        captured_at=TIMESTAMP,
        feature=TEXT,
    ),
)
MAP_REQUESTS = Table(
    "map_requests",
    dict(
        request_id=LONG,
        requested_at=TIMESTAMP,
        viewer_id=LONG,
        layer=TEXT,
        zoom=INT,
        tile_x=INT,
        tile_y=INT,
        bbox=BOX,
    ),
)

NETWORK_LAYERS = (SUBSTATIONS, FEEDERS, DEVICES, SERVICE_POINTS)
STORED_LAYERS = (*NETWORK_LAYERS, OUTAGES)
PUBLIC_LAYERS = (OUTAGES_PUBLIC, FEEDERS_PUBLIC)
