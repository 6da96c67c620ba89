"""The directory read from saved responses and fetched page by page.

The users and the page service below are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
import time

from salesight.sources import directory


def _user(uid, name, lat, lng):
    return {"id": uid, "name": name, "username": f"u{uid}", "email": f"u{uid}@example.com",
            "address": {"street": "s", "geo": {"lat": lat, "lng": lng}}}


PAGES = {
    1: [_user(1, "Ann", "-12.25", "40.5"), _user(2, "Bo", 10.5, -3), _user(2, "Bo", 10.5, -3)],
    2: [_user(3, "Cy", "x", " 7.25 "), {"id": 4, "name": "Di", "username": "d", "email": "d@example.com"}],
}


def test_saved_responses_read_back(spark):
    folder = tempfile.mkdtemp(prefix="saved-pages-")
    for page, users in PAGES.items():
        with open(os.path.join(folder, f"page-{page}.json"), "w") as fh:
            json.dump(users, fh)
        time.sleep(0.01)
    got = {r.customer_id: (r.name, r.lat, r.lon) for r in directory.read_saved_pages(spark, folder).collect()}
    assert got == {1: ("Ann", -12.25, 40.5), 2: ("Bo", 10.5, -3.0), 3: ("Cy", None, 7.25), 4: ("Di", None, None)}


def _page_service():
    calls = {"n": 0}

    def get(url):
        calls["n"] += 1
        page = int(url.rsplit("=", 1)[1])
        if page == 3:
            return 503, "<html>busy</html>"
        return 200, json.dumps(PAGES[page])

    return get


def test_fetched_pages_give_the_same_users(spark):
    requests = spark.createDataFrame(
        [(p, f"https://directory.example/users?page={p}") for p in (1, 2, 3)], "page bigint, url string"
    )
    pages = directory.fetch_pages(requests, _page_service, backoff_seconds=0.0)
    rows = {r.page: r for r in pages.collect()}
    assert rows[3].status == 503 and rows[1].status == 200
    users = {r.customer_id: (r.name, r.lat, r.lon) for r in directory.directory_users(pages).collect()}
    assert users == {1: ("Ann", -12.25, 40.5), 2: ("Bo", 10.5, -3.0), 3: ("Cy", None, 7.25), 4: ("Di", None, None)}
