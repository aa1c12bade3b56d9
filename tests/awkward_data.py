"""Test datasets sampled from small pools of edge-case values, so that ties, nulls and hot keys are common.

All data is synthetic, and the malformed JSON is intentional.
"""

import random
from datetime import datetime, timedelta

from tests.builders import at, make_landing_file, reply, write_tables

ROLES = [
    None,
    "",
    *["baker"] * 3,
    "Baker",
    " baker",
    "café chef",
    "cafe\u0301 chef",
    "\uff5e",
    "\U0001f35e",
]
TITLES = [
    None,
    "",
    "Baker",
    "Senior Baker - Nights",
    "BAKER ",
    'Chef "Urgent"',
    "???",
    "Lead",
]
COMPANIES = [
    *[
        None,
        "",
        " ",
        "&",
        "&&",
        "Co",
        "Co Ltd",
        "co.",
        "Oak Ltd",
        "Oaks",
        "Éclair Works",
        "éclair  works PLC",
    ],
    *["Millstone Ltd"] * 6,
    *[
        "Millstone",
        "Milstone & Co",
        "Millstones",
        "Millstonis",
        "Milstoe",
        "Mill\U0001d400stone",
    ],
]
LOCATIONS = [
    *[
        None,
        "",
        ",",
        " , ",
        "Ashby",
        "Ashby, South",
        " Ashby ,  North ",
        "ASHBY, North",
        "Ashby,\tNorth",
    ],
    *["Ashby, North"] * 5,
    *[
        "Old Town, Ashby, North",
        ", North",
        "Brück, n/a",
        "Brück, Île",
        "\U0001f35e, \uff5e",
        "\uff5e, \U0001f35e",
    ],
]
SALARIES = [
    None,
    None,
    0.0,
    -0.0,
    -3.0,
    0.4,
    10.0,
    21.0,
    250.5,
    30000.0,
    30000.0,
    30001.0,
    41234.56,
    16777217.0,
]
CONTRACTS = [None, "", "n/a", "full_time", "full_time", "PART_TIME"]
DESCRIPTIONS = [
    *[
        None,
        "",
        "   ",
        "On site.",
        "Work REMOTELY",
        "hybrıd",
        "HYBRİD",
        "wor\u212a from home",
        "work-from-home",
    ],
    *[
        "work  from home",
        'Line\none "quoted" \\ end',
        "x" * 30_000 + " remote",
        "x" * 30_000 + " office",
    ],
]
POSTED = [
    *[
        None,
        datetime(2019, 12, 30),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 6, 30, 23, 59, 59, 999_999),
    ],
    *[
        datetime(2026, 7, 1),
        datetime(2026, 8, 30, 23, 59),
        datetime(2026, 8, 31),
        datetime(2027, 1, 1, 0, 0, 0, 500),
    ],
]
VALID_CREATED = [
    "2026-03-08T02:30:00Z",
    "2026-09-01T23:59:59+02:00",
    "2026-09-02T00:00:00-11:30",
    "2024-02-29T12:00:00Z",
]
CREATED = [
    *[None, *VALID_CREATED] * 4,
    *[
        "",
        "soon",
        "2026-02-30T10:00:00Z",
        "2026-09-01",
        "2026-09-01T25:00:00Z",
        "2026-09-01T10:00:00Z\n",
    ],
]
SEARCH_TITLES = [
    *[
        "baker",
        "baker ",
        "bak er\t",
        " baker\u00a0",
        "Baker",
        "",
        ".net developer",
        "_chef",
        "ci/cd: c++ 100%",
    ],
    *[
        "../up",
        "what? [a]*{b}",
        "pâtissier\u3000",
        "tab\tinside",
        'say "hi" \\ }',
        "very long é " * 40,
    ],
]
SEARCH_COUNTRIES = ["gb", "gb", " gb\n", "GB", "\u2003de", ""]
MALFORMED_DOCUMENTS = [
    *[
        "",
        " ",
        "null",
        "[]",
        "{}",
        '"text"',
        '[{"jobs": [], "count": 1, "results": []}]',
        '{"jobs": null, "count": 1}',
    ],
    *[
        '{"Jobs": [], "results": []}',
        '{"jobs": [], "count": 0, "results": []} x',
        "{'jobs': []}",
    ],
    '{"count": 3, "jobs": [{"id": "1"}], "results": [{"id": "1"}',
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    raw = [
        _generate_posting(rng, str(advert_id))
        for advert_id in rng.sample(range(1, 2000), 300)
    ]
    mirror = [
        row if rng.random() < 0.6 else _mutate_posting(rng, row) for row in raw[40:]
    ]
    mirror += [
        {**_generate_posting(rng, f"0{advert_id}"), "location": "Aby, East"}
        for advert_id in range(20)
    ]
    return write_tables(
        data_dir,
        files=3,
        search_runs=[_generate_search_run(rng, run_id) for run_id in range(8, 24)],
        api_replies=_generate_api_replies(rng),
        landing_files=_generate_landing_files(rng),
        raw_postings=raw,
        mirror_postings=mirror,
        posting_feed=_generate_feed(rng, raw),
    )


def _generate_posting(rng, advert_id):
    return {
        "id": advert_id,
        "job_title_short": rng.choice(ROLES),
        "title": rng.choice(TITLES),
        "job_posted_date": rng.choice(POSTED),
        "company_name": rng.choice(COMPANIES),
        "location": rng.choice(LOCATIONS),
        "salary_min": rng.choice(SALARIES),
        "salary_max": rng.choice(SALARIES),
        "contract_type": rng.choice(CONTRACTS),
        "description": rng.choice(
            [rng.choice(DESCRIPTIONS), *[f"Advert {rng.randrange(400)}"] * 3]
        ),
        "redirect_url": rng.choice([None, "https://jobs.example/1"]),
        "load_date": at(rng.choice([1, 9, 17])),
    }


def _mutate_posting(rng, row):
    replacement = _generate_posting(rng, row["id"])
    return {
        **row,
        **{name: replacement[name] for name in rng.sample(sorted(replacement), 2)},
    }


def _generate_feed(rng, raw):
    adverts = [
        *raw[:25],
        *(
            _generate_posting(rng, advert_id)
            for advert_id in [None, "", "007", "7", "x"]
        ),
    ]
    for n in range(12):
        adverts.append(
            {
                **_generate_posting(rng, f"n{n}"),
                "company_name": f"New {n % 7}",
                "location": "New, Place",
            }
        )
    records = []
    for record_id in [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10**6), 700)]:
        advert = adverts[0] if rng.random() < 1 / 3 else rng.choice(adverts)
        timestamp = at(
            rng.choice([1, 2, 9, 9, 16, 17, 25, 31]),
            rng.choice([0, 0, 23]),
            rng.choice([0, 0, 1, 59]),
        )
        records.append(
            {
                **(advert if rng.random() < 0.5 else _mutate_posting(rng, advert)),
                "record_id": record_id,
                "country": rng.choice([None, "", "gb", "gb", "gb"]),
                "load_date": timestamp + timedelta(microseconds=rng.choice([0, 0, 1])),
            }
        )
    records += rng.choices(records, k=60) + [records[5]] * 100
    rng.shuffle(records)
    return records


def _generate_job(rng, clean=False):
    job = {
        "id": rng.choice(
            [rng.randrange(400), str(rng.randrange(400))] * 8 + [None, ""]
        ),
        "title": rng.choice(TITLES),
        "created": rng.choice(CREATED),
        "company": rng.choice(
            [None, {}, *[{"display_name": rng.choice(COMPANIES), "size": 3}] * 5]
        ),
        "location": rng.choice([None, *[{"display_name": rng.choice(LOCATIONS)}] * 5]),
        "salary_min": rng.choice([*SALARIES, 20]),
        "salary_max": rng.choice([*SALARIES, 45_000]),
        "contract_time": rng.choice(CONTRACTS),
        "description": rng.choice(DESCRIPTIONS[:-2]),
        "redirect_url": "https://jobs.example/2",
        "job_title_short": "stray role",
        "ID": "not the id",
        "odd.key": rng.choice(
            [None, True, "true", "12", 1.5, [], [1, "a"], {}, {"a": None}]
        ),
    }
    job = {name: value for name, value in job.items() if rng.random() < 0.95}
    return {**job, "id": rng.randrange(5), "created": None} if clean else job


def _generate_search_run(rng, run_id):
    return {
        "run_id": run_id,
        "started_at": at(1),
        "countries": rng.choices([*SEARCH_COUNTRIES, None], k=rng.randrange(4)),
        "job_titles": rng.choices([*SEARCH_TITLES, None], k=rng.randrange(8)),
    }


def _generate_api_replies(rng):
    replies = []
    for _ in range(90):
        title = rng.choice(
            ["baker", rng.choice(SEARCH_TITLES), rng.choice(SEARCH_TITLES)]
        )
        search = {
            "run_id": rng.randrange(8, 24),
            "job_title": title,
            "country": rng.choice(SEARCH_COUNTRIES),
        }
        count = rng.choice([0, 1, 50, 51, 120, 500, 501, 10**12])
        for page in range(min(count // 50, 10) + 2):
            results = [
                _generate_job(rng)
                for _ in range(rng.choice([0, 1, 2, 30 if title == "baker" else 3]))
            ]
            error_overrides = rng.choice(
                [{}] * 30
                + [
                    {"status_code": 429},
                    {"status_code": 500, "body": None},
                    {"body": None},
                ]
                + [{"body": rng.choice(MALFORMED_DOCUMENTS)}, {"page": -1}]
            )
            base_reply = reply(
                len(replies),
                page,
                count,
                results,
                requested_at=at(rng.choice([1, 2])),
                **search,
            )
            replies.append({**base_reply, **error_overrides})
    return replies


def _generate_landing_files(rng):
    files = {}
    for _ in range(110):
        run_id = rng.randrange(8, 30)
        clean = run_id % 3 == 0
        title = (
            rng.choice(["baker", rng.choice(SEARCH_TITLES)]).rstrip().replace(" ", "")
        )
        path = f"{run_id}/{title}_{rng.choice(SEARCH_COUNTRIES).strip()}.json"
        jobs = [_generate_job(rng, clean) for _ in range(rng.choice([0, 1, 3, 25]))]
        country = rng.choice([None, "", "gb", "01", "a/b=c", "é"])
        files[path] = make_landing_file(
            path, jobs, rng.choice(ROLES), country, landed_at=at(rng.choice([1, 2]))
        )
    for index, content in enumerate(MALFORMED_DOCUMENTS):
        path = f"{100 + index % 10}/{['baker_gb', 'other'][index // 10]}.json"
        files[path] = make_landing_file(path, content=content, landed_at=at(20))
    return list(files.values())
