"""Tests for the CSV-to-mart refresh: results, reruns and resuming after a failure."""

from pathlib import Path

import pytest

from campuslake.errors import QualityGateError
from campuslake.model import TABLES
from campuslake.plans import refresh
from campuslake.quality import checks
from campuslake.quality.rules import RowCount
from campuslake.sources.tables import TableSet
from tests.extracts import write_csv_delivery
from tests.school import make_rows


class SimulatedCrash(BaseException):
    """Simulates a process crash, which bypasses the job's exception handlers."""


@pytest.fixture
def raw_root(tmp_path):
    return write_csv_delivery(
        tmp_path / "raw", {name: make_rows(name) for name in TABLES}
    )


@pytest.fixture
def layers(monkeypatch):
    """Replace the layer builders with stubs that record calls and raise any exceptions queued in ``failures``."""

    class LayerStubs:
        calls = []
        failures = {layer: [] for layer in refresh.LAYERS}

    def make_stub(layer):
        def build(*_, **__):
            LayerStubs.calls.append(layer)
            if LayerStubs.failures[layer]:
                raise LayerStubs.failures[layer].pop()

        return build

    for layer in refresh.LAYERS:
        monkeypatch.setattr(refresh, f"build_{layer}", make_stub(layer))
    return LayerStubs


@pytest.mark.parametrize("interrupted", refresh.LAYERS)
def test_crashed_refresh_resumes_after_last_completed_layer(
    lake, raw_root, layers, interrupted
):
    layers.failures[interrupted].append(SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        refresh.refresh_lake(raw_root, lake)
    assert layers.calls[-1] == interrupted

    run = refresh.refresh_lake(raw_root, lake)
    expected_attempts = {layer: 1 + (layer == interrupted) for layer in refresh.LAYERS}
    assert layers.calls == [
        layer for layer, count in expected_attempts.items() for _ in range(count)
    ]
    assert {layer: run.attempts(layer) for layer in refresh.LAYERS} == expected_attempts


def test_rerun_after_completed_refresh_rebuilds_all_layers(lake, raw_root, layers):
    for _ in range(2):
        run = refresh.refresh_lake(raw_root, lake)
    assert layers.calls == [*refresh.LAYERS] * 2 and run.attempts("gold") == 1


def test_infrastructure_failure_is_retried_once(lake, raw_root, layers):
    layers.failures["bronze"] += [OSError()]
    layers.failures["silver"] += [OSError(), OSError()]
    with pytest.raises(OSError):
        refresh.refresh_lake(raw_root, lake)
    assert layers.calls == ["bronze", "bronze", "silver", "silver"]


def test_quality_gate_failure_is_not_retried_and_corrected_input_is_reingested(
    lake, raw_root, layers
):
    layers.failures["silver"].append(QualityGateError(["a rule"]))
    with pytest.raises(QualityGateError):
        refresh.refresh_lake(raw_root, lake)
    write_csv_delivery(Path(raw_root), {"leads": make_rows("leads", [{}, {}])})
    refresh.refresh_lake(raw_root, lake)
    assert layers.calls == ["bronze", "silver", *refresh.LAYERS]


def test_row_count_check_detects_missing_file(spark, lake):
    bronze = TableSet(
        "the test", {"leads": "crm"}, lambda _: spark.range(10, numPartitions=2)
    )
    lake.silver.write_all(bronze)
    next(Path(lake.silver.root).glob("crm/leads/part-*")).unlink()
    assert checks.validate_row_counts(
        bronze, lake.silver.tables(), [RowCount("leads")]
    ).first() == ("leads", 10, 5, False)
