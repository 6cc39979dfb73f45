"""Column vocabulary of the season panel and the scoring specification.

Two layouts carry the same content: the typed feed (``season_stats``) names
the three-point and two-point columns ``fg3``/``fg2``; the parsed season files
keep the header spelling ``3p``/``2p``.  A :class:`PanelSpec` binds one layout
to the peer group, the player identity and the nine scored categories.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header of a delivered season file, in file order (30 fields).
FILE_HEADER = (
    "Rk,Player,Pos,Age,Tm,G,GS,MP,FG,FGA,FG%,3P,3PA,3P%,2P,2PA,2P%,eFG%,"
    "FT,FTA,FT%,ORB,DRB,TRB,AST,STL,BLK,TOV,PF,PTS"
).split(",")

# The 22 raw per-game measures, in header order, as named in the typed feed.
TYPED_MEASURES = [
    "fg", "fga", "fgp", "fg3", "fg3a", "fg3p", "fg2", "fg2a", "fg2p", "efg",
    "ft", "fta", "ftp", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]

# The same 22 measures as named in the parsed season files.
FILE_MEASURES = [
    "fg", "fga", "fgp", "3p", "3pa", "3pp", "2p", "2pa", "2pp", "efg",
    "ft", "fta", "ftp", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]

# Descriptive columns that precede the measures in a clean panel row.
DESCRIPTIVE = ["position", "age", "team", "gp", "gs", "mp"]

TOTAL_TEAM = "TOT"
NAME_MARKER = "*"


@dataclass(frozen=True)
class Category:
    """One scored category.

    ``column`` is the measure read.  With a ``volume`` the category is a
    shooting ratio: its raw score is the impact ``(ratio - mean ratio) *
    volume``.  ``inverted`` flips the sign so that higher is always better.
    """

    name: str
    column: str
    volume: str | None = None
    inverted: bool = False

    @property
    def z(self) -> str:
        return "z" + self.name

    @property
    def n(self) -> str:
        return "n" + self.name


def _categories(three: str) -> tuple[Category, ...]:
    return (
        Category("fg", "fgp", volume="fga"),
        Category("ft", "ftp", volume="fta"),
        Category("3p", three),
        Category("trb", "trb"),
        Category("ast", "ast"),
        Category("stl", "stl"),
        Category("blk", "blk"),
        Category("tov", "tov", inverted=True),
        Category("pts", "pts"),
    )


@dataclass(frozen=True)
class PanelSpec:
    """Where a panel keeps its keys, periods and measures."""

    group: tuple[str, ...] = ("league", "year")
    entity: tuple[str, ...] = ("league", "name")
    period: str = "year"
    age: str = "age"
    measures: tuple[str, ...] = tuple(TYPED_MEASURES)
    categories: tuple[Category, ...] = field(default_factory=lambda: _categories("fg3"))

    @property
    def keys(self) -> list[str]:
        """Columns that identify one player season."""
        return list(dict.fromkeys([*self.group, *self.entity]))

    @property
    def z_cols(self) -> list[str]:
        return [c.z for c in self.categories]

    @property
    def n_cols(self) -> list[str]:
        return [c.n for c in self.categories]

    @property
    def row_cols(self) -> list[str]:
        """Columns of a clean panel row, in published order."""
        return [*self.keys, *DESCRIPTIVE, *self.measures]


TYPED = PanelSpec()
FILES = PanelSpec(measures=tuple(FILE_MEASURES), categories=_categories("3p"))

# Column order of a scored row: clean columns, nine z, ztot, nine n, ntot.
def scored_cols(spec: PanelSpec) -> list[str]:
    return [*spec.row_cols, *spec.z_cols, "ztot", *spec.n_cols, "ntot"]


def experience_cols(spec: PanelSpec) -> list[str]:
    """Column order of a scored row with experience in front."""
    return ["exp", *scored_cols(spec)]


# Scores carried into the forecasting table, in published order.
LAG_MEASURES = ["ztot", "ntot", "zfg", "zft", "z3p", "ztrb", "zast", "zstl", "zblk", "ztov", "zpts"]
TARGETS = ["zfg", "zft", "z3p", "ztrb", "zast", "zstl", "zblk", "ztov", "zpts"]
