"""A collection's conventions for aliases, missing values, lists and external authority links."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

LIST_SEPARATOR = ";"
ENGLISH = "en"

# Archive name suffix that marks a second delivery from the same archive.
ALIAS_SUFFIX = " (Word files)"

# Maps each column to the sentinel that catalogues use for a missing value.
SENTINELS = {
    "language": "http://kg.example/schema/missing_value",
    "sending_place": "> Missing value",
    "target_place": "> Missing value",
    "gender": "Unknown",
}

# Maps each derived column to the substring that identifies links to its external authority.
AUTHORITIES = {
    "alumni_link": "http://alumni.example",
    "biography_link": "http://biography.example",
    "wiki_link": "http://wiki.example",
}


@dataclass(frozen=True)
class Conventions:
    """Collection-specific configuration for data cleaning.

    ``aliases`` maps additional archive names to their canonical names.
    """

    alias_suffix: str = ALIAS_SUFFIX
    aliases: Mapping[str, str] = field(default_factory=dict)
    sentinels: Mapping[str, str] = field(default_factory=SENTINELS.copy)
    authorities: Mapping[str, str] = field(default_factory=AUTHORITIES.copy)


DEFAULT_CONVENTIONS = Conventions()
