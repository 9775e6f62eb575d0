"""Where the tables of one lake live."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeLayout:
    """Table locations under one lake root (any Hadoop URI)."""

    root: str
    raw_prefix: str = "raw/topic1"
    silver_prefix: str = "silver/users"
    hub_prefix: str = "dv/hub_user"
    satellite_prefix: str = "dv/sat_user_profile"
    mart_prefix: str = "marts/users_by_country_gender"
    quarantine_prefix: str = "quarantine/users"
    raw_location: str | None = None

    def _at(self, prefix: str) -> str:
        return f"{self.root.rstrip('/')}/{prefix}"

    @property
    def raw(self) -> str:
        """The raw zone; ``raw_location`` places it outside the root (a shared landing area)."""
        return self.raw_location or self._at(self.raw_prefix)

    @property
    def silver(self) -> str:
        return self._at(self.silver_prefix)

    @property
    def hub(self) -> str:
        return self._at(self.hub_prefix)

    @property
    def satellite(self) -> str:
        return self._at(self.satellite_prefix)

    @property
    def mart(self) -> str:
        return self._at(self.mart_prefix)

    @property
    def quarantine(self) -> str:
        return self._at(self.quarantine_prefix)
