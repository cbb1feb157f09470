"""A made-up store API served from files, for tests: ``file-api://<dir>/store/<id>``
answers ``<dir>/<id>.json`` with 200, ``<dir>/<id>.fail`` with 503 (the first N
calls, N the file's content, counted in ``<dir>/<id>.calls``), else 404."""

from __future__ import annotations

import os


def get(url: str, headers: dict, timeout: float):
    path = url.split("file-api://", 1)[1]
    folder, _, store_id = path.rpartition("/store/")
    if path.endswith("/count"):
        with open(os.path.join(path.rsplit("/", 1)[0], "count.json"), encoding="utf-8") as fh:
            return 200, fh.read()
    fail = os.path.join(folder, f"{store_id}.fail")
    if os.path.exists(fail):
        calls_file = os.path.join(folder, f"{store_id}.calls")
        calls = int(open(calls_file).read()) if os.path.exists(calls_file) else 0
        with open(calls_file, "w") as fh:
            fh.write(str(calls + 1))
        if calls < int(open(fail).read()):
            return 503, '{"message": "Internal server error"}'
    body = os.path.join(folder, f"{store_id}.json")
    if os.path.exists(body):
        with open(body, encoding="utf-8") as fh:
            return 200, fh.read()
    return 404, '{"message": "Store not found"}'
