"""The monitored region and the thresholds for cleaning, detection and reconstruction."""

from __future__ import annotations

import math
from dataclasses import dataclass

from closequarters.functions.geo import METRES_PER_DEGREE, NAUTICAL_MILE_M


@dataclass(frozen=True)
class Region:
    """A bounding box extending ``radius_m`` north, south, east and west of its centre."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_m: float = 50 * NAUTICAL_MILE_M

    def __post_init__(self) -> None:
        if not self.radius_m > 0:
            raise ValueError(f"a region needs a positive radius, not {self.radius_m}")
        (south, north), (west, east) = self.lat_range, self.lon_range
        if not (-90 < south and north < 90 and -180 < west and east < 180):
            raise ValueError(f"{self} touches a pole or the antimeridian")

    @property
    def metres_per_degree(self) -> dict[str, float]:
        """Metres per degree of ``lat`` and ``lon`` at the centre."""
        lon_scale = math.cos(math.radians(self.center_lat))
        return {"lat": METRES_PER_DEGREE, "lon": METRES_PER_DEGREE * lon_scale}

    @property
    def km_per_degree(self) -> tuple[float, ...]:
        """Kilometres per degree of latitude and longitude, rounded to the nearest metre."""
        return tuple(
            round(metres) / 1_000 for metres in self.metres_per_degree.values()
        )

    @property
    def lat_range(self) -> tuple[float, float]:
        """The latitude bounds as ``(south, north)``."""
        radius_deg = self.radius_m / self.metres_per_degree["lat"]
        return self.center_lat - radius_deg, self.center_lat + radius_deg

    @property
    def lon_range(self) -> tuple[float, float]:
        """The longitude bounds as ``(west, east)``."""
        radius_deg = self.radius_m / self.metres_per_degree["lon"]
        return self.center_lon - radius_deg, self.center_lon + radius_deg


@dataclass(frozen=True)
class Settings:
    """Configuration for report validation, encounter detection and reconstruction.

    Attributes:
        region: Bounding box used to filter fixes.
        mmsi_range: MMSIs assigned to ships, as opposed to shore stations, buoys and aircraft.
        sog_range: Valid range of speed over ground, in knots.
        default_length_m: Vessel length to use when a report has none.
        strict: Fail on a malformed number or date instead of parsing it as null.
        proximity_m: Maximum north-south and east-west distance between paired fixes.
        bucket_s: Size of the time bucket that paired fixes must share.
        across_buckets: Pair fixes less than ``bucket_s`` apart, even across bucket boundaries.
        min_crossing_deg: Headings must differ by more than this to count as crossing.
        min_combined_sog: Minimum sum of the two speeds, in knots.
        symmetric_roles: Accept any tug-like type on either side, not only on the higher MMSI.
        hull_margin_m: Margin added to the mean of the two lengths in the hull distance filter.
        sharp_turn_deg: Minimum course change that counts as a sharp turn.
        half_window_s: Length of the reconstruction window on each side of the match time.
        step_s: Interval of the shared time grid onto which both tracks are resampled.
        safety_limit_m: Separation at or below which vessels are dangerously close.
    """

    region: Region = Region()
    mmsi_range: tuple[int, int] = (200_000_000, 799_999_999)
    sog_range: tuple[float, float] = (0.0, 50.0)
    default_length_m: float = 20.0
    strict: bool = False

    proximity_m: float = 300.0
    bucket_s: int = 60
    across_buckets: bool = False
    min_crossing_deg: float = 36.0
    min_combined_sog: float = 14.0
    symmetric_roles: bool = False
    hull_margin_m: float = 50.0
    sharp_turn_deg: float = 15.0

    half_window_s: int = 600
    step_s: int = 5
    safety_limit_m: float = 60.0

    def __post_init__(self) -> None:
        for name in ("proximity_m", "bucket_s", "half_window_s", "step_s"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        if self.half_window_s < self.bucket_s:
            raise ValueError(
                "half_window_s must cover bucket_s, so a window holds both fixes"
            )
        if self.half_window_s % self.step_s:
            raise ValueError(
                "step_s must divide half_window_s, so a window ends on a tick"
            )

    def require_shared_buckets(self, operation: str) -> None:
        """Raise ValueError if ``across_buckets`` is set, as ``operation`` does not support it."""
        if self.across_buckets:
            raise ValueError(
                f"{operation} works bucket by bucket and cannot use across_buckets"
            )


DEFAULTS = Settings()
