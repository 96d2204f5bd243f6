from collections import Counter

import pytest

from hourlake import spec as S


def test_layout_has_101_columns_with_expected_conversions():
    layout = S.AD_REQUEST_LAYOUT
    assert len(layout) == 101
    kinds = Counter(c.kind for c in layout)
    assert kinds == {S.PASS: 49, S.TIME: 1, S.BIGINT: 9, S.INT: 11, S.DOUBLE: 1, S.JSON_LIST: 29, S.JSON_MAP: 1}


def test_layout_order_and_spelling():
    names = S.AD_REQUEST_LAYOUT.names
    assert names[:4] == ["Time", "TimeUsec2", "KeyPart", "ctmap"]
    assert names[-4:] == ["BACKFILLKEYPART", "PROTECTEDAUDIENCEAPIDELIVERY", "hb_dsp", "hb_crid"]
    assert S.AD_REQUEST_LAYOUT.column("lineitemname").name == "LineItemname"
    assert S.AD_REQUEST_LAYOUT.sources[3] == "CTMAP"


def test_with_kind_changes_one_column_only():
    raw = S.AD_REQUEST_LAYOUT.with_kind("ctmap", S.PASS)
    diff = [(a.name, a.kind, b.kind) for a, b in zip(S.AD_REQUEST_LAYOUT, raw) if a.kind != b.kind]
    assert diff == [("ctmap", S.JSON_MAP, S.PASS)]


def test_parse_rejects_unknown_kind_and_duplicates():
    with pytest.raises(ValueError):
        S.LayoutSpec.parse("a weird")
    with pytest.raises(ValueError):
        S.LayoutSpec.parse("a pass\nA pass")
