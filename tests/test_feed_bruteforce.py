"""Feed and keyword jobs over whole tables, against the plain-Python rules
of ``plain_rules`` run line by line."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest


def test_reject_reasons_of_made_up_lines():
    from buzzscope.sources.feeds import reject_reason

    # Made-up malformed lines for the test.
    assert reject_reason("") == "blank"
    assert reject_reason("<item><title>a</title>") == "truncated element"
    assert reject_reason('<?xml version="1.0"?>') == "no element found"
    assert reject_reason("<item>a & b</item>") == "not well-formed (invalid token)"
    assert reject_reason("<item>&nbsp;</item>") == "undefined entity"
    assert reject_reason("<item/> tail") == "junk after document element"
    assert reject_reason("<item><title>ok</title></item>") is None
