"""Constants and presets of the data-work measurement method.

The method measures how much an economy invests in data work from the text of
job adverts.  Every stage is parameterised; a :class:`Preset` bundles the
parameters of one published variant of the method so that a whole run can be
reproduced by name.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Occupation codes (four-digit SOC 2020) known to do data work, per category.
# Revised groups, used by the default method.
REVISED_ANCHORS: dict[str, tuple[str, ...]] = {
    "entry": ("4152",),
    "database": ("2134", "3133"),
    "analytics": ("3544", "2433"),
}

# Older groups, used by the census, threshold, first dictionary and feature variants.
LEGACY_ANCHORS: dict[str, tuple[str, ...]] = {
    "entry": ("4111", "4112", "4113", "4114", "4121", "4131", "4132", "4150"),
    "database": ("2423", "2136"),
    "analytics": ("2421", "2424", "2133", "2135"),
}

CATEGORIES: tuple[str, ...] = ("entry", "database", "analytics")

# Whole words that end a phrase in the rule-based chunker.
STOP_WORDS: tuple[str, ...] = ("and", "the", "of", "to", "a", "in", "is", "for", "with")

# Two-digit industry division ranges (inclusive) to accounting sectors; the wide list.
DIVISION_RANGES: tuple[tuple[int, int, str], ...] = (
    (1, 3, "A"),
    (5, 39, "B-E"),
    (41, 43, "F"),
    (45, 56, "G-I"),
    (58, 63, "J"),
    (64, 66, "K"),
    (68, 68, "L"),
    (69, 82, "M-N"),
    (84, 88, "O-Q"),
    (90, 98, "R-T"),
    (99, 99, "U"),
)

# Demonstration rule: first digit of an occupation code to an industry section letter.
SECTION_BY_FIRST_DIGIT: dict[str, str] = {
    "1": "M", "2": "M", "3": "J", "4": "N", "5": "F",
    "6": "Q", "7": "G", "8": "C", "9": "N",
}

# Single section letters folded into the grouped sectors of the accounts.
SECTION_GROUPS: dict[str, str] = {
    "B": "B-E", "C": "B-E", "D": "B-E", "E": "B-E",
    "G": "G-I", "H": "G-I", "I": "G-I",
    "M": "M-N", "N": "M-N",
    "O": "O-Q", "P": "O-Q", "Q": "O-Q",
    "R": "R-T", "S": "R-T", "T": "R-T",
}

# Markup (alpha) on labour cost per sector; sectors without one use the fallback.
SECTOR_ALPHA: dict[str, float] = {
    "B-E": 6.45, "F": 6.64, "G-I": 2.95, "J": 2.97, "K": 3.91,
    "M-N": 2.79, "O-Q": 2.07, "R-T": 3.06, "A": 3.62, "L": 3.62, "U": 3.62,
}
ALPHA_FALLBACK = 3.62
ALPHA_LOW = 1.58
# Low and central markups of the census sensitivity table.
MARKUP_SENSITIVITY_LOW = 1.50
MARKUP_SENSITIVITY_CENTRAL = 3.62

# Capitalisation rates (entry, database, analytics) per scenario, in report order.
CAPITALISATION_RATES: dict[str, tuple[float, float, float]] = {
    "Low": (0.15, 0.35, 0.55),
    "Central": (0.25, 0.50, 0.75),
    "High": (0.35, 0.65, 0.95),
}

# Reference data terms used to polish the learned vocabulary.
GOLD_TERMS: tuple[str, ...] = (
    "data", "database", "analytics", "statistics", "software", "algorithm", "sql",
    "python", "spreadsheet", "dashboard", "cloud", "server", "etl", "visualization",
    "reporting", "infrastructure", "automation", "modeling", "machine learning",
    "artificial intelligence",
)

TARGET_WORD = "data"
ADVERT_YEARS: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024, 2025)
ACCOUNTS_YEAR = 2023
POUNDS = 1_000_000.0
MILLIONS = 1.0


@dataclass(frozen=True)
class Preset:
    """Parameters of one end-to-end variant of the method.

    flag_mode:   'distinct_terms' counts distinct vocabulary terms per advert,
                 'occurrences' counts strongly scored phrase occurrences.
    soc_mode:    'regex' takes the first run of four digits, 'prefix' the first
                 four characters as supplied.
    industry:    'census' allocates occupations to sectors with census weights,
                 'rule' maps the first code digit to a section.
    valuation:   'total', 'mixed', 'components' or 'capitalisation'.
    daily_phrase_rows: count phrases per dated advert from rows stored by day.
    reaverage:   weigh the sector shares by adverts once more after the allocation.
    money_scale: 1 keeps accounts in millions, 1e6 converts them to pounds.
    """

    name: str
    min_sim: float
    intensive_at: int
    flag_mode: str
    anchors: dict[str, tuple[str, ...]]
    soc_mode: str
    industry: str
    valuation: str
    money_scale: float
    min_lift: float = 10.0
    min_count: int = 500
    min_gold: float | None = None
    years: tuple[int, ...] = ADVERT_YEARS
    accounts_year: int = ACCOUNTS_YEAR
    daily_phrase_rows: bool = False
    reaverage: bool = False

    def with_(self, **kw) -> "Preset":
        return replace(self, **kw)


PRESETS: dict[str, Preset] = {
    "final": Preset(
        name="final", min_sim=0.35, intensive_at=3, flag_mode="distinct_terms",
        anchors=REVISED_ANCHORS, soc_mode="regex", industry="census", valuation="total",
        money_scale=POUNDS, min_lift=10.0, min_count=500,
        min_gold=0.45,
    ),
    "dictionary_v2": Preset(
        name="dictionary_v2", min_sim=0.35, intensive_at=3, flag_mode="distinct_terms",
        anchors=REVISED_ANCHORS, soc_mode="regex", industry="census", valuation="mixed",
        money_scale=POUNDS, min_lift=10.0, min_count=500,
    ),
    "dictionary_v1": Preset(
        name="dictionary_v1", min_sim=0.50, intensive_at=3, flag_mode="distinct_terms",
        anchors=LEGACY_ANCHORS, soc_mode="regex", industry="census", valuation="mixed",
        money_scale=POUNDS, min_lift=10.0, min_count=5,
    ),
    "threshold": Preset(
        name="threshold", min_sim=0.50, intensive_at=3, flag_mode="occurrences",
        anchors=LEGACY_ANCHORS, soc_mode="prefix", industry="census", valuation="mixed",
        money_scale=MILLIONS,
    ),
    "census": Preset(
        name="census", min_sim=0.45, intensive_at=3, flag_mode="occurrences",
        anchors=LEGACY_ANCHORS, soc_mode="prefix", industry="census", valuation="components",
        daily_phrase_rows=True, reaverage=True,
        money_scale=MILLIONS,
    ),
    "features": Preset(
        name="features", min_sim=0.01, intensive_at=1, flag_mode="occurrences",
        anchors=LEGACY_ANCHORS, soc_mode="prefix", industry="rule", valuation="capitalisation",
        money_scale=MILLIONS,
    ),
}
