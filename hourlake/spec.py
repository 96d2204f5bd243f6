"""Declarative column layout of an hourly event export.

One ordered list describes both sides of the export: the raw extract (the
warehouse column names, matched ignoring case) and the conformed table (the
output spelling and the conversion applied to each column).  Adding or
retyping a column is a one-line change here; every operator derives its
projection from the layout instead of carrying its own column list.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Conversion kinds.
PASS = "pass"          # copied with its input type
TIME = "time"          # event time rendered as text (a string input is kept)
BIGINT = "bigint"      # 64-bit integer, truncated, null outside the range
INT = "int"            # 32-bit integer, truncated, null outside the range
DOUBLE = "double"      # nearest double
JSON_LIST = "json_list"  # JSON list text to array<string>
JSON_MAP = "json_map"    # JSON object of lists to map<string, array<string>>

KINDS = (PASS, TIME, BIGINT, INT, DOUBLE, JSON_LIST, JSON_MAP)


@dataclass(frozen=True)
class ColumnSpec:
    """One export column: its conformed spelling and its conversion.

    The raw extract carries the same name in upper case; names are matched
    ignoring case, as Spark resolves them.
    """

    name: str
    kind: str

    @property
    def source(self) -> str:
        return self.name.upper()


@dataclass(frozen=True)
class LayoutSpec:
    """An ordered tuple of export columns."""

    columns: tuple[ColumnSpec, ...]

    @classmethod
    def parse(cls, text: str) -> "LayoutSpec":
        cols = []
        for line in text.strip().splitlines():
            name, kind = line.split()
            if kind not in KINDS:
                raise ValueError(f"unknown conversion {kind!r} for column {name}")
            cols.append(ColumnSpec(name, kind))
        names = [c.name.lower() for c in cols]
        if len(set(names)) != len(names):
            raise ValueError("column names must be unique ignoring case")
        return cls(tuple(cols))

    def __len__(self) -> int:
        return len(self.columns)

    def __iter__(self):
        return iter(self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def sources(self) -> list[str]:
        return [c.source for c in self.columns]

    def of_kind(self, *kinds: str) -> list[ColumnSpec]:
        return [c for c in self.columns if c.kind in kinds]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(name)

    def with_kind(self, name: str, kind: str) -> "LayoutSpec":
        """The same layout with one column converted differently."""
        if kind not in KINDS:
            raise ValueError(f"unknown conversion {kind!r}")
        target = self.column(name)
        return LayoutSpec(tuple(replace(c, kind=kind) if c is target else c for c in self.columns))


# The ad-request log layout: the 101 conformed column names, in output order,
# each with its conversion.  The spellings (mixed case included) are those of
# the published analytics table and must not change.
AD_REQUEST_LAYOUT = LayoutSpec.parse(
    """
    Time time
    TimeUsec2 bigint
    KeyPart pass
    ctmap json_map
    IsFilledRequest pass
    requestedadunitsizes json_list
    MobileDevice pass
    OSVersion pass
    MobileCapability pass
    MobileCarrier pass
    ServingRestriction pass
    PublisherProvidedID pass
    IsCompanion pass
    VideoPosition int
    PodPosition int
    DeviceCategory pass
    IsInterstitial pass
    UserId pass
    RefererURL pass
    RequestLanguage pass
    AdUnitId bigint
    TopAdUnitId bigint
    TopAdUnitName pass
    AdUnitName pass
    Country pass
    Region pass
    Browser pass
    OS pass
    Metro pass
    PostalCode pass
    BandWidth pass
    GfpContentId int
    AdvertiserId bigint
    CreativeSize pass
    CreativeId bigint
    LineItemId bigint
    LineItemname pass
    OrderId bigint
    ordername pass
    CreativeSizeDelivered pass
    CreativeVersion int
    Product pass
    TargetedCustomCriteria pass
    DealId bigint
    DealType pass
    EstimatedBackfillRevenue pass
    ImpressionId pass
    YieldGroupCompanyId bigint
    YieldGroupNames pass
    Advertiser pass
    Buyer pass
    AdxAccountId int
    VideoFallbackPosition int
    measurable int
    viewable int
    codeserves int
    revenue double
    impressions int
    pvk pass
    sess pass
    siteid pass
    bucket pass
    amp json_list
    abgroup json_list
    lazy json_list
    deployment json_list
    refresh json_list
    plugin json_list
    flag json_list
    hbho json_list
    vpwxvph json_list
    vbho json_list
    fpv json_list
    vprenum json_list
    nref json_list
    doc_ref json_list
    site_code json_list
    branch json_list
    utm_campaign json_list
    utm_medium json_list
    utm_source json_list
    at_custom_1 json_list
    hb_pb json_list
    hb_bidder json_list
    CHILDNETWORKCODE pass
    SELLERRESERVEPRICE pass
    AUDIENCESEGMENTIDS json_list
    USERIDENTIFIERSTATUS pass
    PPIDPRESENCE pass
    VASTERROR pass
    VASTERRORNAMES json_list
    yieldcompanynames pass
    nativeformat pass
    nativestyle pass
    click int
    verticals json_list
    flag_slot json_list
    BACKFILLKEYPART pass
    PROTECTEDAUDIENCEAPIDELIVERY pass
    hb_dsp json_list
    hb_crid json_list
    """
)

# Slice keys of the warehouse log, the staging area and the output table.
LOG_DATE, LOG_HOUR = "data_date", "data_hour"
PART_DATE, PART_HOUR, PART_RUN = "date", "hour", "job_run_id"
