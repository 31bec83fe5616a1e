"""A small edge-case dataset with ties, missing data, duplicates, cycles and malformed text.

All data is synthetic, including the corrupted response bodies and files.
"""

import json
import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP, make_response_row
from trialmill.domain import AREA, AREAS
from trialmill.schemas import RAW_TRIALS

# Each pool is a pipe-delimited list of candidate values; a lone "~" represents null.
_VALUE_POOLS = {
    AREA: "oncology|oncology|cardiology|neurology|immunology|Oncology|NA|a/b=c 50%|(all)|007",
    "overall_status": "COMPLETED|COMPLETED|TERMINATED|TERMINATED|WITHDRAWN|SUSPENDED|SUSPENDED"
    "|RECRUITING|NOT_YET_RECRUITING|terminated|COMPLETED |N/A|REMOVED|~",
    "phase": "EARLY_PHASE1|PHASE1|PHASE2|PHASE2|PHASE3|PHASE4|NA|PHASE9|phase1||~",
    "start_date": "2010-01-01|2010-01|2010|2012-2-29|2016-7-4|2019-12-31|2023-05|2026-01-01"
    "|2026-01-02|2005-12-31|2006-01-01|2023-02-30|0000| 2020|1582-10-10|0999-1|20-21-22|None|~",
    "completion_date": "2010-01-01|2012-02-29|2016-07-03|2016-07-04|2020|2024-11|2026-01-01"
    "|2026-01-02|2027-3-1|1583|2023-13|2020-01-01\n|May 2023|~",
    "why_stopped": "Slow accrual|slow  ACCRUAL!|very slow accrual|very very slow accrual|slow"
    "|COVID-19, not funding|Business reasons, no safety concern|Not safety\nfutility"
    "|no|no-funds; funds|without efficacy|sponsor  decision|Sponsor Decision|the PI left|PI left"
    "|nothing adverse|the PI left.|The P.I. left (lot_7) 100%|équipe ÉQUIPE 𝔸𝔹|  |?!|N/A|~",
    "enrollment_count": "1|49|49.5|50|199|200|499.99|500|120.0| 45 |1e3|+75|007|.5|5.|0|-5|1e999"
    "|1,200|12d|0x1F|inf|NaN|~",
    "study_type": "|".join(["INTERVENTIONAL"] * 9) + "|OBSERVATIONAL|INTERVENTIONAL |~",
    "lead_sponsor": "Northern Institute|Northern Institute|Northern Institute|Short Lab|Short Lob"
    "|The Northern Institute|NORTHERN-INSTITUTE|Northern Institut|Northern Instituto"
    "|Nothern Instituto"
    "|abcdefghijkl|abcdefghijk|Theodor Clinic Two|odor Clinic Two|The|!!|Hôpital 𝔸 Central|None|~",
    "lead_sponsor_class": "OTHER|INDUSTRY|industry|NIH|UNKNOWN|NULL|~",
}
_TITLE_SUFFIXES = (
    '|| in adults|, "Part B"\nIn Adults| \\ 50 µg |\r\nagain and again and again| 𝔸'
)
_CONDITIONS = (
    "Asthma|ASTHMA| asthma |Flu|Flu, Severe|Ödem|ödem|Unspecified||𝔸 pox|ﬀ pox|Gout"
)
_LABELS = "Safety concern|Funding issue|Investigator or staff|Other/unspecified|~"
_KEYWORDS = "left|LEFT| pi |P.I.|(lot_|100%|ÉQUIPE|équipe|%|_|l|𝔸𝔹||~"
_IGNORED_FIELD_VALUES = [True, 1.5, None, [], [[1], ["a", None]], {"a": [{"b": {}}]}]


def tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    generator = _DatasetGenerator(seed)
    return {
        "trials_raw": [generator.raw(f"NCT{n}") for n in range(900)],
        "study_updates": generator.with_copies(
            [generator.update(n) for n in range(700)]
        ),
        "api_responses": generator.with_copies(generator.responses()),
        "study_pages": generator.with_copies(
            [generator.page(*key) for key in generator.page_keys()]
        ),
        "csv_extracts": [generator.extract(n) for n in range(-2, 25)],
        "reason_labels": generator.with_copies(
            [generator.label(n) for n in range(400)]
        ),
        "watchlists": [generator.watched() for _ in range(400)],
        "reason_rules": [
            {"rule_id": 100 - n, "category": f"Rule {n % 4}", "keyword": keyword}
            for n, keyword in enumerate(_parse_pool(_KEYWORDS))
        ],
    }


def _parse_pool(pool):
    return [None if value == "~" else value for value in pool.split("|")]


class _DatasetGenerator(random.Random):
    def one_of(self, pool):
        return self.choice(_parse_pool(pool))

    def chance(self, probability):
        return self.random() < probability

    def some_id(self):
        return "NCT7" if self.chance(0.2) else f"NCT{self.randrange(820, 940)}"

    def moment(self):
        day_offset = self.choice([0, 31, 59, 66, 67, 90, 120, 150, 181])
        return BASE_TIMESTAMP + timedelta(
            day_offset, hours=self.choice([0, 0, 2.5, 6, 23.99])
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def raw(self, nct_id):
        row = {name: self.one_of(pool) for name, pool in _VALUE_POOLS.items()}
        title = f"A {self.one_of('Pilot|pilot|Large')} study of drug X-{self.randrange(25)} given"
        title += " twice daily for twelve weeks" + self.one_of(_TITLE_SUFFIXES)
        conditions = [self.one_of(_CONDITIONS) for _ in range(self.randrange(3))]
        conditions += [f"Rare {self.randrange(60)}"] * self.randrange(2)
        row["brief_title"] = (
            title if self.chance(0.9) else self.one_of("Two words||#1 trial|~")
        )
        row["conditions"] = (
            self.choice(["; ", ";"]).join(conditions) if self.chance(0.95) else None
        )
        return {name: row.get(name, nct_id) for name in RAW_TRIALS}

    def update(self, update_id):
        changed_at = self.moment()
        return self.raw(self.some_id()) | {
            "update_id": update_id,
            "changed_at": changed_at,
            "pulled_at": changed_at
            + timedelta(hours=self.choice([0, 24, 24.01, 1000])),
            "is_removed": self.chance(0.1),
        }

    def label(self, label_id):
        return {
            "label_id": label_id,
            "nct_id": f"NCT{self.randrange(-10, 300)}",
            "reviewer": self.one_of("a|b|c"),
            "category": self.one_of(_LABELS),
            "labeled_at": self.moment(),
        }

    def watched(self):
        raw_id = self.choice(
            [self.some_id(), f"  {self.some_id().lower()} ", "", " ", None]
        )
        return {"watchlist_id": self.randrange(6), "nct_id": raw_id}

    def damaged(self, value):
        """Return a copy of a nested value with random keys dropped and values nulled, recursively."""
        if self.chance(0.03):
            return None
        if isinstance(value, dict):
            return {
                key: self.damaged(item)
                for key, item in value.items()
                if self.chance(0.97)
            }
        return (
            [self.damaged(item) for item in value] if isinstance(value, list) else value
        )

    def study(self):
        row = self.raw(self.some_id())
        phases = [self.one_of(_VALUE_POOLS["phase"]) for _ in range(self.randrange(4))]
        conditions = [self.one_of(_CONDITIONS) for _ in range(self.randrange(3))]
        sponsor = {"name": row["lead_sponsor"], "class": row["lead_sponsor_class"]}
        modules = {
            "identificationModule": {
                "nctId": row["nct_id"],
                "briefTitle": row["brief_title"],
            },
            "statusModule": {
                "overallStatus": row["overall_status"],
                "whyStopped": row["why_stopped"],
                "startDateStruct": {"date": row["start_date"]},
                "completionDateStruct": {"date": row["completion_date"]},
            },
            "designModule": {
                "studyType": row["study_type"],
                "phases": phases,
                "enrollmentInfo": {"count": row["enrollment_count"]},
            },
            "conditionsModule": {"conditions": conditions},
            "sponsorCollaboratorsModule": {"leadSponsor": sponsor},
        }
        return self.damaged({"protocolSection": modules})

    def page_keys(self):
        areas = [*AREAS, "dermatology", "endocrinology", "Oncology", "a/b=c 50%", "007"]
        keys = [
            (pull, area, page)
            for pull in range(3)
            for area in areas
            for page in range(8)
        ]
        return [key for key in keys if self.chance(0.85)]

    def page(self, pull_id, area, page_no):
        studies = [self.study() for _ in range(self.randrange(6))]
        token = f"t{page_no + 1}" if self.chance(0.8) else self.one_of("t2|t3||~")
        return {
            "pull_id": pull_id,
            "area": area,
            "page_no": page_no,
            "studies": studies if self.chance(0.95) else None,
            "next_page_token": token,
        }

    def responses(self):
        keys = [
            key for key in self.page_keys() for _ in range(self.choice([1, 1, 2, 3]))
        ]
        return [
            self.response(n, *key) for n, key in enumerate(self.sample(keys, len(keys)))
        ]

    def response(self, response_id, pull_id, area, page_no):
        page = self.page(pull_id, area, page_no)
        for study in filter(None, page["studies"] or []):
            study["Extra"] = self.choice(_IGNORED_FIELD_VALUES)
        payload = {"studies": page["studies"], "nextPageToken": page["next_page_token"]}
        body = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.chance(0.5)
        )
        body = body.replace('"count": "500"', '"count": 500')
        malformed = [
            None,
            "",
            "<html>",
            "null",
            "{}",
            body[:-1],
            body + body,
            f"[{body}]",
            f"{body}]",
        ]
        token = (
            f"t{page_no}"
            if page_no > 1 and self.chance(0.9)
            else self.one_of("t2||~|~")
        )
        return make_response_row(response_id, page_no) | {
            "pull_id": pull_id,
            "area": area,
            "page_token": token,
            "requested_at": self.moment(),
            "http_status": 200 if self.chance(0.9) else self.choice([None, 204, 503]),
            "body": f" {body}\r\n" if self.chance(0.85) else self.choice(malformed),
        }

    def extract(self, file_id):
        def format_field(text):
            needs_quotes = any(character in (text or "") for character in ',"\r\n')
            quoted = '"' + (text or "").replace('"', '""') + '"'
            return quoted if needs_quotes or self.chance(0.1) else text or ""

        header = list(RAW_TRIALS)
        records = [
            self.choice([header] * 8 + [header[:-1], header + [""], header[::-1], []])
        ]
        for _ in range(self.choice([0, 3, 20, 20])):
            values = [
                *self.raw(self.choice([self.some_id(), None])).values(),
                None,
                "x",
            ]
            n_fields = self.choice([13] * 8 + [0, 1, 11, 12, 14, 15])
            records.append(header if self.chance(0.02) else values[:n_fields])
        text = "".join(
            ",".join(map(format_field, r)) + self.choice(["\n", "\r\n"])
            for r in records
        )
        text = self.choice(["", "", "\r\n\n"]) + (
            text if self.chance(0.7) else text.rstrip("\r\n")
        )
        return {
            "file_id": file_id,
            "file_name": "../same.csv",
            "content": text * (file_id != 3),
        }
