"""A fake feature service backed by an in-memory list, with no network access."""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeTransport:
    """Serve up to ``cap`` features per page, or the ``failures`` response for that offset."""

    features: list[dict]
    cap: int = 1000
    announced: int | None = None
    failures: dict[int, tuple] = field(default_factory=dict)
    requests: list[tuple[str, dict]] = field(default_factory=list)

    def __call__(
        self, url: str, params: Mapping[str, object]
    ) -> tuple[int | None, str | None]:
        self.requests.append((url, dict(params)))
        if params.get("returnCountOnly"):
            count = len(self.features) if self.announced is None else self.announced
            return 200, json.dumps({"count": count})
        offset = params["resultOffset"]
        page_features = self.features[
            offset : offset + min(self.cap, params["resultRecordCount"])
        ]
        return self.failures.get(offset, (200, json.dumps({"features": page_features})))
