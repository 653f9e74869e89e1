"""Model configuration: aliases, scope patterns and literal rows.

The values below are data, not logic: they decide which spellings merge and
which literal rows the model appends.  They are kept together so a data team
can review them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

HISTORICAL = "historical"
CURRENT = "current"
MANUAL = "manual_2026"

# Team-name aliases: source spelling -> canonical name.  Five respellings of
# current-edition names, two split teams merged into their parent, one rename.
TEAM_ALIASES: tuple[tuple[str, str], ...] = (
    ("Rep. of Kestria", "Kestria Republic"),
    ("St. Orlan", "Saint Orlan"),
    ("Curaçavo", "Curavo"),
    ("Türmen", "Turmen"),
    ("Bel-Aruna", "Bel Aruna"),
    ("West Valdoria", "Valdoria"),
    ("East Valdoria", "Valdoria"),
    ("Zembaru", "Zembaru DR"),
)

# The current edition is absent from the historical edition feed, so the
# model appends it as one literal row after the men's-editions filter.
CURRENT_EDITION = {
    "tournament_id": "GC-2026",
    "tournament_name": "2026 Global Cup",
    "year": 2026,
    "start_date": date(2026, 6, 11),
    "end_date": date(2026, 7, 19),
    "host_country": "Valdoria / Orvania / Kestland",
    "winner": "Valdoria",
    "count_teams": 48,
}

# Hand-entered award winners of the current edition (award, player, team as
# typed).  Team names go through the alias table before they are resolved.
MANUAL_AWARDS: tuple[tuple[str, str, str], ...] = (
    ("Golden Ball", "Marka Velandor", "Valdoria"),
    ("Golden Boot", "Tiso Ranelqu", "Rep. of Kestria"),
    ("Silver Boot", "Arno Velistri", "Türmen"),
    ("Bronze Boot", "Lenu Garovel", "Curaçavo"),
    ("Golden Glove", "Ravi Sotelbo", "Valdoria"),
    ("Best Young Player", "Oro Tamisel", "Valdoria"),
)


@dataclass(frozen=True)
class ModelConfig:
    """Settings of one model build.

    include_pattern / exclude_pattern scope editions case-insensitively; the
    exclude is needed because "Women" contains "men".  alias_scope "all"
    applies the aliases to every team name; "as_written" applies them only
    where the original scripts did (winners, awards, cards).
    """

    aliases: tuple[tuple[str, str], ...] = TEAM_ALIASES
    include_pattern: str = "%men%"
    exclude_pattern: str = "%women%"
    current_edition: dict = field(default_factory=lambda: dict(CURRENT_EDITION))
    manual_awards: tuple[tuple[str, str, str], ...] = MANUAL_AWARDS
    alias_scope: str = "all"
    competition_type: str = "Men's"

    def cache_key(self) -> tuple:
        return (
            self.aliases,
            self.include_pattern,
            self.exclude_pattern,
            tuple(sorted(self.current_edition.items())),
            self.manual_awards,
            self.alias_scope,
            self.competition_type,
        )
