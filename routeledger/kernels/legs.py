"""Great-circle distances within a task."""

from __future__ import annotations

import numpy as np

from routeledger.functions.geo import EARTH_RADIUS_M


def haversine(
    lat_a: np.ndarray, lng_a: np.ndarray, lat_b: np.ndarray, lng_b: np.ndarray
) -> np.ndarray:
    """The haversine of the angle between positions in degrees, which grows with their distance."""
    north = np.sin(np.radians(lat_b - lat_a) / 2) ** 2
    east = np.sin(np.radians(lng_b - lng_a) / 2) ** 2
    return north + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * east


class GreatCircleLegs:
    """Stands in for the matrix of a route too long to hold one: `legs[a, b]` works out millimetres as asked."""

    def __init__(self, lats: np.ndarray, lngs: np.ndarray):
        self._lats, self._lngs = lats, lngs

    def __len__(self) -> int:
        return len(self._lats)

    def __getitem__(
        self, places: tuple[np.ndarray | int, np.ndarray | int]
    ) -> np.ndarray:
        a, b = places
        half_chord = np.sqrt(
            haversine(self._lats[a], self._lngs[a], self._lats[b], self._lngs[b])
        ).clip(max=1)
        return np.floor(2 * EARTH_RADIUS_M * np.arcsin(half_chord) * 1000 + 0.5).astype(
            np.int64
        )


Legs = np.ndarray | GreatCircleLegs
