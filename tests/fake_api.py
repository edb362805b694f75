"""A stand-in for the feed's HTTP API, used by the paged-source tests: it serves a JSON file of
records (made up by the test) by $limit and $offset, and can fail a set number of times."""

import json
import os
import urllib.parse


def serve(url: str, query: str):
    path = url[len("file://"):]
    q = dict(urllib.parse.parse_qsl(query))
    limit, offset = int(q["$limit"]), int(q["$offset"])
    flaky = path + ".flaky"
    if os.path.exists(flaky):
        left = int(open(flaky).read() or 0)
        if left > 0:
            with open(flaky, "w") as f:
                f.write(str(left - 1))
            return 503, '{"code":"server_error"}'
    with open(path) as f:
        records = json.load(f)
    return 200, json.dumps(records[offset:offset + limit])
