"""The load scope: one year, a list of months and a list of fleets."""

from __future__ import annotations

from dataclasses import dataclass

from . import spec


@dataclass(frozen=True)
class Scope:
    """Which publisher files a load covers.

    The default is the first five months of 2023 for both fleets.
    """

    year: int = 2023
    months: tuple[int, ...] = (1, 2, 3, 4, 5)
    fleets: tuple[str, ...] = ("yellow", "green")

    def __post_init__(self):
        object.__setattr__(self, "months", tuple(int(m) for m in self.months))
        object.__setattr__(self, "fleets", tuple(self.fleets))
        for m in self.months:
            if not 1 <= m <= 12:
                raise ValueError(f"month {m} is not between 1 and 12")

    def check_fleets(self) -> "Scope":
        for fleet in self.fleets:
            spec.check_fleet(fleet)
        return self

    def files(self):
        """(fleet, year, month, file name) for each file, fleet by fleet."""
        return [
            (fleet, self.year, month, spec.file_name(fleet, self.year, month))
            for fleet in self.fleets
            for month in self.months
        ]


DEFAULT_SCOPE = Scope()
