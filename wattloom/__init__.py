"""Electricity-meter analytics on Apache Spark: tariff rollups, machine runtime, gap filling and audits."""

from wattloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
