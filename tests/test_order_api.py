"""The HTTP side of the order source, with answers that stand in for the shop; all orders are made up."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.parse

import pytest
from shelfcast.sources import order_api

BASE = "https://shop.invalid/orders.json"
OPTIONS = {"from_date": "2024-01-01", "to_date": "2024-01-03", "base_url": BASE, "auth_header": "X-Key", "token": "made-up"}


def order(number, created_at):
    return {"id": number, "created_at": created_at, "total_price": "7.50", "customer": None, "unknown": 1,
            "line_items": [{"name": "Cup", "sku": "A", "quantity": 2, "price": "3.75"}]}


class Answer(io.BytesIO):
    def __init__(self, orders, following=None):
        super().__init__(json.dumps({"orders": orders}).encode())
        self.headers = {"Link": f'<{following}>; rel="next"'} if following else {}


@pytest.fixture()
def shop(monkeypatch):
    """Answers by turn for each day; records the requests and the pauses between them."""
    answers, seen, pauses = {}, [], []

    def urlopen(request, timeout):
        seen.append(request)
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlparse(request.full_url).query))
        answer = answers[query.get("created_at_min", query.get("page"))].pop(0)
        if isinstance(answer, int):
            raise urllib.error.HTTPError(request.full_url, answer, "made up", {}, None)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(order_api.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(order_api.time, "sleep", pauses.append)
    return answers, seen, pauses


def read(**options):
    reader = order_api.OrderApiReader({**OPTIONS, **options})
    return [[(row[4], row[5], row[6][0]) for row in reader.read(part)] for part in reader.partitions()]


def test_pages_are_followed_and_slices_do_not_overlap(shop):
    answers, seen, pauses = shop
    answers |= {"2024-01-01": [Answer([order(1, "2024-01-01T09:00:00Z"), order(2, "2024-01-02T00:00:00Z")], f"{BASE}?page=b")],
                "b": [Answer([order(3, "2024-01-01T23:59:59Z")])],
                "2024-01-02": [Answer([order(2, "2024-01-02T00:00:00Z"), order(4, None)])]}
    assert read() == [[(1, 0, 1), (2, 0, 3)], [(1, 0, 2)]]
    assert len(seen) == 3 and not pauses
    assert all(request.get_header("X-key") == "made-up" for request in seen)


def test_busy_answers_and_dropped_connections_are_tried_again(shop):
    answers, _, pauses = shop
    answers |= {"2024-01-01": [429, TimeoutError(), Answer([order(1, "2024-01-01T09:00:00Z")])], "2024-01-02": [Answer([])]}
    assert read() == [[(1, 0, 1)], []]
    assert pauses == [1, 2]


@pytest.mark.parametrize("answers_given, message", [([500, 500], "answered 500"), ([403], "answered 403")])
def test_a_lasting_failure_ends_the_extract(shop, answers_given, message):
    shop[0]["2024-01-01"] = answers_given
    with pytest.raises(RuntimeError, match=message):
        read(retries="1")
