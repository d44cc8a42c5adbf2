"""Pitch dimensions and the expected-threat grid. Feed coordinates range from 0 to 100 on both axes."""

from dataclasses import dataclass

THREAT_PLACES = 5

# Expected threat (xT) of possession in each cell. The row index runs across the pitch, the column index towards the opponent's goal.
STANDARD_THREAT = (
    (
        0.00638,
        0.00779,
        0.00844,
        0.00927,
        0.01126,
        0.01248,
        0.01473,
        0.01853,
        0.02412,
        0.02755,
        0.03467,
        0.03792,
    ),
    (
        0.00739,
        0.00896,
        0.00977,
        0.01070,
        0.01275,
        0.01400,
        0.01683,
        0.02122,
        0.02756,
        0.03178,
        0.05812,
        0.04617,
    ),
    (
        0.00846,
        0.01022,
        0.01115,
        0.01214,
        0.01423,
        0.01549,
        0.01852,
        0.02412,
        0.03046,
        0.03608,
        0.09139,
        0.06388,
    ),
    (
        0.00958,
        0.01132,
        0.01228,
        0.01322,
        0.01511,
        0.01633,
        0.01948,
        0.02534,
        0.03185,
        0.03819,
        0.11186,
        0.07436,
    ),
    (
        0.00958,
        0.01132,
        0.01228,
        0.01322,
        0.01511,
        0.01633,
        0.01948,
        0.02534,
        0.03185,
        0.03819,
        0.11186,
        0.07436,
    ),
    (
        0.00846,
        0.01022,
        0.01115,
        0.01214,
        0.01423,
        0.01549,
        0.01852,
        0.02412,
        0.03046,
        0.03608,
        0.09139,
        0.06388,
    ),
    (
        0.00739,
        0.00896,
        0.00977,
        0.01070,
        0.01275,
        0.01400,
        0.01683,
        0.02122,
        0.02756,
        0.03178,
        0.05812,
        0.04617,
    ),
    (
        0.00638,
        0.00779,
        0.00844,
        0.00927,
        0.01126,
        0.01248,
        0.01473,
        0.01853,
        0.02412,
        0.02755,
        0.03467,
        0.03792,
    ),
)


@dataclass(frozen=True)
class Pitch:
    """Pitch dimensions in metres and the xT value of each cell, indexed as ``threat[zone_y][zone_x]``."""

    length: float = 105
    width: float = 68
    threat: tuple[tuple[float, ...], ...] = STANDARD_THREAT

    def __post_init__(self) -> None:
        if len({len(row) for row in self.threat}) != 1 or not self.threat[0]:
            raise ValueError("the threat grid must be a rectangle of at least one cell")

    @property
    def zones_x(self) -> int:
        return len(self.threat[0])

    @property
    def zones_y(self) -> int:
        return len(self.threat)

    def x_metres(self, x: str) -> str:
        return f"(({x} / 100) * {self.length}D)"

    def y_metres(self, y: str) -> str:
        return f"(({y} / 100) * {self.width}D)"

    def zone_x(self, x: str) -> str:
        return _zone_index(x, self.zones_x)

    def zone_y(self, y: str) -> str:
        return _zone_index(y, self.zones_y)

    def cell(self, zone_x: str, zone_y: str) -> str:
        """Return the zero-based, row-major index of a cell."""
        return f"({zone_y} * {self.zones_x} + {zone_x})"

    def threat_at(self, zone_x: str, zone_y: str) -> str:
        """Look up a cell's xT to five decimal places, or null for a missing cell. The grid is inlined to avoid a join."""
        values = ", ".join(
            f"{value:.{THREAT_PLACES}f}D" for row in self.threat for value in row
        )
        return f"get(array({values}), {self.cell(zone_x, zone_y)})"


def _zone_index(coordinate: str, num_zones: int) -> str:
    """Map a coordinate to its zone, clamping out-of-bounds values. ``greatest`` skips nulls, hence the null check."""
    clamped = (
        f"least(greatest((({coordinate}) / 100) * {num_zones}, 0D), {num_zones - 1}D)"
    )
    return f"if(({coordinate}) IS NULL, NULL, CAST({clamped} AS INT))"


STANDARD_PITCH = Pitch()
