"""Tests for reading from feature services and relational databases."""

from __future__ import annotations

import io
import json
import uuid
from unittest import mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from stormgrid.operators.pages import ESRI_JSON, GEOJSON
from stormgrid.plans.ingest.service_layers import read_service_layer
from stormgrid.sources.feature_service import FeatureService, http_get
from stormgrid.sources.warehouse import read_table
from tests.fake_service import FakeTransport
from tests.support import feeder_feature, outage_feature

URL = "https://north.example/layer/0"


@pytest.mark.parametrize("announced", [None, 0, 20, 300])
@pytest.mark.parametrize(
    ("wire_format", "feature"), [(GEOJSON, outage_feature), (ESRI_JSON, feeder_feature)]
)
def test_pagination_reads_all_features_regardless_of_reported_count(
    spark, wire_format, feature, announced
):
    transport = FakeTransport(
        [feature(number=number) for number in range(53)], 7, announced
    )
    layer = read_service_layer(
        spark, FeatureService(URL, wire_format, transport=transport), 3
    )
    positions = layer.selectExpr(
        "result_offset + pos", "int(properties.number)"
    ).collect()
    assert sorted(positions) == [(number, number) for number in range(53)]


def test_page_request_uses_all_fields_wgs84_and_stable_order():
    transport = FakeTransport([])
    FeatureService(
        f"{URL}/", ESRI_JSON, order_by="feeder_id", transport=transport
    ).page(40, 1000)
    expected_params = {
        "where": "1=1",
        "outFields": "*",
        "outSR": 4326,
        "orderByFields": "feeder_id",
    }
    expected_params |= {"f": "json", "resultOffset": 40, "resultRecordCount": 1000}
    assert transport.requests == [(f"{URL}/query", expected_params)]


# These failure responses are synthetic.
@pytest.mark.parametrize(
    "answer",
    [(503, "busy"), (None, None), (200, '{"error": {}}'), (200, '{"features": [')],
)
def test_failed_page_raises_instead_of_truncating_results(spark, answer):
    transport = FakeTransport([outage_feature()] * 9, cap=3, failures={6: answer})
    with pytest.raises(Exception, match="ServiceError.*offset 6"):
        read_service_layer(spark, FeatureService(URL, transport=transport)).count()


def test_http_get_returns_status_and_body_for_success_error_and_timeout():
    response = addinfourl(io.BytesIO("é".encode()), {}, URL, 200)
    http_error = HTTPError(URL, 403, "Forbidden", {}, io.BytesIO(b"no"))
    outcomes = [response, http_error, TimeoutError()]
    with mock.patch(
        "stormgrid.sources.feature_service.urlopen", side_effect=outcomes
    ) as mock_urlopen:
        results = [http_get(URL, {"where": "1=1"}) for _ in outcomes]
    assert results == [(200, "é"), (403, "no"), (None, None)]
    mock_urlopen.assert_called_with(f"{URL}?where=1%3D1", timeout=60)


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
