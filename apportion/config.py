"""Run settings: which columns play which role, and the six geography modes.

An apportionment run is described by four options (zone keys, whether the run is
limited to the blocks of an area of interest, how a missing zone key is reported,
and which centroid rule resolves split blocks without housing units) plus the
estimate year.  The six named modes are presets over those options.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Label written in place of a missing zone key in the reporting keys.
NOT_AVAILABLE = "Not Available"

# The five block measures carried for a year, as column-name prefixes of the
# estimates table (POP2010, HHP2010, ...).
MEASURES = ("POP", "HHP", "GQ", "HU", "OHU")

# Estimate years present in the block estimates extract.
ESTIMATE_YEARS = tuple(range(2010, 2021))

# Centroid rules for blocks that have parcels, no housing units and several zones.
ZONE_RULE = "zone"                     # second key must match; county ignored
ALL_KEYS_RULE = "all_keys"             # fill missing keys, then all keys must match
PARTIAL_COVERAGE_RULE = "partial_coverage"  # county must match; lookup may say Not Available


@dataclass(frozen=True)
class Settings:
    """Everything that shapes one allocation run.

    ``zone_keys`` pairs each source column of the parcel overlay (and of the
    centroid lookup) with the standard name used inside the run; the reporting
    key of a standard name ``K`` is ``bK``.
    """

    mode: int = 6
    year: int = 2010
    zone_keys: tuple[tuple[str, str], ...] = (
        ("CNTYNAME", "COUNTY"),
        ("code", "SecField"),
        ("CityID", "SecField2"),
    )
    restrict_to_aoi: bool = False
    missing_label: str | None = NOT_AVAILABLE
    centroid_rule: str = ALL_KEYS_RULE
    prefix: str = "hctjur"
    block_id: str = "GEOID10"
    county_code: str = "COUNTYFP10"
    parcel_id: str = "parcel_id"
    building_parcel_id: str = "parcel_id"
    units: str = "residential_units"
    filter_flag: str = "Filter"
    #: Columns of the group-quarters picks that hold the zone keys; those named like the reporting keys if empty.
    pick_keys: tuple[str, ...] = ()

    @property
    def key_names(self) -> list[str]:
        """Standard (raw) zone key names, e.g. COUNTY, SecField, SecField2."""
        return [dst for _, dst in self.zone_keys]

    @property
    def source_keys(self) -> list[str]:
        """Zone key columns as named in the parcel overlay and the lookup."""
        return [src for src, _ in self.zone_keys]

    @property
    def report_names(self) -> list[str]:
        """Reporting key names, e.g. bCOUNTY, bSecField, bSecField2."""
        return ["b" + k for k in self.key_names]

    @property
    def scope_parcels(self) -> bool:
        """Modes limited to an area of interest keep only flagged parcels."""
        return self.restrict_to_aoi

    def measure(self, name: str) -> str:
        """Column of the estimates table holding a measure for the run's year."""
        return f"{name}{self.year}"

    def for_year(self, year: int) -> "Settings":
        return replace(self, year=year)


_TWO_KEYS = (("CNTYNAME", "COUNTY"), ("code", "SecField"))

# The six geography modes.  Output names follow what each mode computes.
MODES: dict[int, Settings] = {
    # 1: jurisdictions covering the whole region; missing keys stay missing.
    1: Settings(mode=1, zone_keys=_TWO_KEYS, restrict_to_aoi=False, missing_label=None,
                centroid_rule=ZONE_RULE, prefix="juris"),
    # 2: annexations, limited to blocks touching the area of interest.
    2: Settings(mode=2, zone_keys=_TWO_KEYS, restrict_to_aoi=True,
                centroid_rule=ZONE_RULE, prefix="anx"),
    # 3: urban growth area change; computed exactly as mode 2.
    3: Settings(mode=3, zone_keys=_TWO_KEYS, restrict_to_aoi=True,
                centroid_rule=ZONE_RULE, prefix="uga"),
    # 4: rural-to-city annexation keyed by county, code and city.
    4: Settings(mode=4, restrict_to_aoi=True, centroid_rule=ALL_KEYS_RULE, prefix="rc"),
    # 5: partial coverage such as centres or buffers.
    5: Settings(mode=5, zone_keys=_TWO_KEYS, restrict_to_aoi=True,
                centroid_rule=PARTIAL_COVERAGE_RULE, prefix="hct"),
    # 6: two geographies crossed (county x transit-area code x city).
    6: Settings(mode=6, restrict_to_aoi=False, centroid_rule=ALL_KEYS_RULE, prefix="hctjur"),
}


def settings_for(mode: int, year: int = 2010) -> Settings:
    """Preset settings of a geography mode for an estimate year."""
    try:
        return MODES[mode].for_year(year)
    except KeyError:
        raise ValueError(f"unknown geography mode {mode}; expected 1 to 6") from None
