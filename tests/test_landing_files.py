"""Whole landing files as numbered lines, and delete notices among them."""

from __future__ import annotations

import os

import brute
from geofeed.plans import landed
from geofeed.sources.topic import LANDING_FILE, file_lines


def plain_lines(content: bytes) -> list[bytes]:
    pieces = content.split(b"\n")
    if not pieces[-1]:
        pieces.pop()
    return [p[:-1] if p.endswith(b"\r") else p for p in pieces]


def test_every_line_keeps_its_number_and_bytes(spark):
    contents = [b"", b"\n", b"a\r\n\r\nb\r\r\nc", "x y\né".encode(), b"cut \xd0\nnext\xff", b"\r"]
    files = spark.createDataFrame([(str(i), bytearray(c)) for i, c in enumerate(contents)], LANDING_FILE)
    got = {(r.landed_file, r.line_number): bytes(r.value) for r in file_lines(files).collect()}
    assert got == {(str(i), n): line for i, c in enumerate(contents) for n, line in enumerate(plain_lines(c), 1)}


def test_landing_folder(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        files = {r["landed_file"]: bytes(r["content"]) for r in brute.table(folder, "landing_files")}
        want = {(f, n): line.decode("utf-8", errors="replace") for f, c in files.items() for n, line in enumerate(plain_lines(c), 1)}
        assert {(r.landed_file, r.line_number): r.value for r in landed.landed_files_to_lines(spark, folder).collect()} == want
        posts, gone = {}, set()
        for content in files.values():
            for line in plain_lines(content):
                status, parsed = brute.parse(line)
                if status == "post":
                    posts[parsed["id"]] = (brute.get(parsed, "user.id"), parsed.get("text"))
                elif status == "other":
                    gone.add(brute.get(parsed, "delete.status.id"))
        kept = {r.id: (r.user_id, r.text) for r in landed.remove_deleted_posts(spark, folder).collect()}
        assert kept == {i: p for i, p in posts.items() if i not in gone} and len(kept) < len(posts)


def test_a_later_notice_withdraws_a_stored_post(spark):
    stored = spark.createDataFrame([(1, 5, "old"), (2, 5, "older")], "id long, user_id long, text string")
    lines = spark.createDataFrame([(b'{"delete":{"status":{"id":1}}}',), (b'{"id":3,"text":"new"}',), (b'{"id":4}x',)], "value binary")
    assert sorted(r.id for r in landed.standing_posts(lines, stored).collect()) == [2, 3]
