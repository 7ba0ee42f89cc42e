"""Predefined queries over a dataset folder.

Every public function here takes ``(spark, folder)``, where ``folder`` contains the tables described in
:mod:`spate.sources.dataset`, and returns a DataFrame. Queries that run a file-writing job direct its
output to a new folder under the cluster's shared checkpoint folder and return that output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from spate.queries import (
    ingest,
    layers,
    maps,
    probes,
    scenarios,
    service,
    sheets,
    streams,
    studies,
    terrain,
)
