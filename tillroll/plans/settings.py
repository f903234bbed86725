"""Settings of an analysis, and what a run hands on from one result to the next."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Settings:
    """The figures that users choose; the defaults are those of the jobs."""

    top_n_customers: int = 10
    top_n_products: int = 10
    top_n_searches: int = 15
    rfm_segments: int = 4
    fuzzy_match_threshold: float = 70
    max_clusters: int = 8
    random_state: int = 42
    min_support: float = 0.02
    min_lift: float = 1.0
    use_categories: bool = True
    prophet_changepoint_prior: float = 0.05
    forecast_days: int = 90
    test_days: int = 30
    arima_seasonal: bool = True
    recency_multiplier: float = 2.0

    @property
    def basket_item(self) -> str:
        return "category_name" if self.use_categories else "sku"


#: Where a settings file keeps each name.
SECTIONS = {
    ("analysis",): ["top_n_customers", "top_n_products", "top_n_searches", "rfm_segments", "fuzzy_match_threshold"],
    ("ml", "segmentation"): ["max_clusters", "random_state"],
    ("ml", "basket"): ["min_support", "min_lift", "use_categories"],
    ("ml", "forecasting"): ["prophet_changepoint_prior", "forecast_days", "test_days", "arima_seasonal"],
    ("ml", "churn"): ["recency_multiplier"],
}

#: Sections about files and charts, which mean nothing to a run on tables.
UNUSED_SECTIONS = {"paths", "data_files", "plot"}


class SettingsError(ValueError):
    """A settings file says something that no job understands."""


def _parsed(text: str) -> Any:
    try:
        import yaml
    except ImportError:
        return json.loads(text or "{}")
    return yaml.safe_load(text)


def settings_from(content: Mapping[str, Any] | None) -> Settings:
    """Settings from the sections of a file; what it leaves out keeps its default.

    Unknown sections and names, and values of another kind than the default's,
    raise :class:`SettingsError`.
    """
    kinds = {f.name: type(f.default) for f in fields(Settings)}
    found: dict[str, Any] = {}

    def read(part: Any, at: tuple[str, ...]) -> None:
        if not isinstance(part or {}, Mapping):
            raise SettingsError(f"{'.'.join(at)} must hold names with values")
        for name, value in (part or {}).items():
            here = (*at, name)
            if here in SECTIONS or any(s[:len(here)] == here for s in SECTIONS):
                read(value, here)
            elif name in SECTIONS.get(at, ()):
                kind = kinds[name]
                if isinstance(value, bool) != (kind is bool) or not isinstance(value, (int, float) if kind is float else kind):
                    raise SettingsError(f"{'.'.join(here)} is {value!r}, which is no {kind.__name__}")
                found[name] = value
            elif at or name not in UNUSED_SECTIONS:
                raise SettingsError(f"unknown setting {'.'.join(map(str, here))}")

    read(content, ())
    return Settings(**found)


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Settings from a YAML or JSON file that Spark can reach; without PyYAML, JSON only."""
    return settings_from(_parsed("\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect())))


class Shop(str):
    """The folder of a shop's raw tables, with settings and the results written so far.

    Jobs take it in place of the plain path, which stands for the default
    settings and no results, and hand it on to the jobs they build on.  With
    ``shared``, a folder that Spark reaches, results that others build on are
    written there when they are first needed, so each is computed once.
    """

    settings: Settings
    written: dict[str, str]

    def __new__(cls, data_dir: str, settings: Settings = Settings(), shared: str | None = None) -> Shop:
        shop = super().__new__(cls, data_dir)
        shop.settings, shop.written, shop.shared = settings, {}, shared
        shop._found, shop._locks = {}, {}
        return shop

    def once(self, name: str, make: Callable[[], Any]) -> Any:
        """What ``make`` gives the first time; jobs that ask meanwhile wait for it."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._found:
                self._found[name] = make()
            return self._found[name]


def settings_of(data_dir: str) -> Settings:
    return data_dir.settings if isinstance(data_dir, Shop) else Settings()


def kept_as(name: str) -> Callable:
    """Read a job's result where the run has already written it under ``name``, or write it for those that follow."""
    def wrap(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            if isinstance(data_dir, Shop) and data_dir.shared and name not in data_dir.written:
                def write() -> None:
                    folder = f"{data_dir.shared}/{name}"
                    job(spark, data_dir).write.parquet(folder)
                    data_dir.written[name] = folder
                data_dir.once(name, write)
            folder = data_dir.written.get(name) if isinstance(data_dir, Shop) else None
            return spark.read.parquet(folder) if folder else job(spark, data_dir)
        return run
    return wrap
