"""Vessel-track and close-encounter analytics on Spark."""

from closequarters.settings import DEFAULTS, Region, Settings

__all__ = ["DEFAULTS", "Region", "Settings"]
