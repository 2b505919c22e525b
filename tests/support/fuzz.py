"""Fuzzer for valid and malformed JSON documents and log lines. All data is synthetic."""

from random import Random

from tests.support import builders

FIELD_NAMES = [
    *["id", "payload", "timestamp", "source", "seq_number", "count"] * 3,
    *["ID", "Payload", "TimeStamp", "Seq_Number", "COUNT", r"\u0069d", r"c\u006Funt"],
    *[
        "\u0131d",
        "\u017fource",
        "id ",
        "",
        "x",
        r"a\"b",
        r"\\",
        r"\ud800",
        "corrupt",
        "end",
    ],
]
STRING_FRAGMENTS = [
    *[
        "a",
        "s",
        "end",
        " ",
        "é",
        "\U0001f4e6",
        "\ufffd",
        "\x7f",
        "\u2028",
        "\x85",
        "'",
        "$1",
    ],
    *["{", "}", "[", "]", ",", ":", "null", r",\"id\":7", r"\",\"source\":\"x"],
    *[r"\"", r"\\", r"\/", r"\n", r"\u0000", r"\u0022", r"\\u0041", r"\\ud800"],
    *[r"\ud83d\udce6", r"\uD83D", r"\udce6"],
]
NUMBERS = [
    *[
        "0",
        "-0",
        "7",
        "-7",
        "1000000",
        "1000001",
        "1.0",
        "1e2",
        "-0.0",
        "1E+400",
        "9" * 1200,
    ],
    *[str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "9" * 18, "9" * 19],
]
INVALID_JSON_TOKENS = [
    "01",
    "+1",
    ".5",
    "1.",
    "-",
    "NaN",
    "Infinity",
    "'a'",
    "True",
    "nul",
    r'"\x"',
    '"\t"',
]
CORRUPTION_BYTES = [
    *(text.encode() for text in '"\\{}[],:/0 \n\x00\x0c\ufeff\xa0'),
    *[
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90",
        b"/**/",
        b',"end"]',
    ],
]


class Fuzzer(Random):
    def one(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def string(self) -> str:
        return '"' + "".join(self.choices(STRING_FRAGMENTS, k=self.randrange(4))) + '"'

    def timestamp(self) -> str:
        year = self.one(
            "2025", "2024", "2000", "1900", "1582", "0001", "0000", "9999", "25"
        )
        month_day = self.one(
            "03-06", "01-01", "02-29", "04-31", "10-10", "12-31", "13-01", "00-00"
        )
        time_of_day = self.one(
            "T00:00:00", "T23:59:59", "T24:00:00", "T00:00:60", " 00:00:00", "T0:0:0"
        )
        fraction = self.one("", ".5", ".0000009", ".123456789012345", ".", ",5")
        utc_offset = self.one(
            "Z", "+00:00", "-00:30", "+05:45", "-23:59", "+24:00", "+0100", "z", ""
        )
        return f'"{year}-{month_day}{time_of_day}{fraction}{utc_offset}"'.replace(
            "T", self.one("T", "T", r"\u0054")
        )

    def value(self, depth: int) -> str:
        kind = self.randrange(8 if depth else 6)
        if kind == 7:
            return self.object(depth - 1)
        if kind == 6:
            return (
                "["
                + ",".join(self.value(depth - 1) for _ in range(self.randrange(3)))
                + "]"
            )
        false_or_invalid = self.one("false", *INVALID_JSON_TOKENS)
        return [
            self.string(),
            self.string(),
            self.choice(NUMBERS),
            "null",
            "true",
            false_or_invalid,
        ][kind]

    def entry(self, name: str, depth: int, spaced: bool) -> str:
        if name.lower() == "timestamp":
            typed_value = self.timestamp()
        elif name.lower() in ("seq_number", "count"):
            typed_value = self.one(str(self.randrange(100)), *NUMBERS)
        else:
            typed_value = self.string()
        tokens = [f'"{name}"', ":", self.one(typed_value, self.value(depth))]
        return "".join(
            (self.one("", " ", "\r\n\t") if spaced else "") + token for token in tokens
        )

    def object(self, depth: int = 2) -> str:
        names = self.choices(FIELD_NAMES, k=self.randrange(5))
        return (
            "{" + ",".join(self.entry(name, depth, spaced=True) for name in names) + "}"
        )

    def document(self) -> bytes:
        producer_json = (
            "{"
            + ",".join(self.entry(name, 1, spaced=False) for name in FIELD_NAMES[:5])
            + "}"
        )
        text = self.one(
            self.choice([self.object(), producer_json]),
            self.value(1),
            self.object() + " \n",
        )
        return self.damaged(text.encode()) if self.random() < 0.3 else text.encode()

    def damaged(self, data: bytes) -> bytes:
        position = self.one(self.randint(0, len(data)), 0, len(data))
        tail = self.one(data[position:], data[position + 1 :], b"", data)
        return data[:position] + self.one(self.choice(CORRUPTION_BYTES), b"") + tail

    def duration(self) -> str:
        def random_term() -> str:
            digits = "".join(
                self.choices("0123456789", k=self.choice([1, 2, 3, 7, 10]))
            )
            fraction_digits = "".join(
                self.choices("0999", k=self.choice([1, 3, 6, 9, 12]))
            )
            integer_part = self.one(
                digits, "0", "0" * 40 + "1", "9" * 19, "9" * 40, str(2**63 - 2)
            )
            fraction = self.choice(["", f".{fraction_digits}"])
            return (
                integer_part + fraction + self.choice(["h", "m", "s", "ms", "µs", "ns"])
            )

        terms = "".join(random_term() for _ in range(self.choice([1, 1, 2, 3])))
        boundary_values = [
            "2562047h47m16.854775807s",
            "2562047h47m16.854775806s",
            "0.5ns999.5ns",
        ]
        return self.one("", "-") + self.one(terms, terms, terms, *boundary_values)

    def line(self) -> str:
        def random_receipt() -> str:
            return builders.make_receipt(
                self.one("m", "", "a=b", 'é"\n', "seq=1"),
                self.one(3, "-0", "007", -(2**63), 2**63, "+1", "\u0663"),
                self.one(4, "0" * 30, 2**31 - 1, 2**31, -1),
                self.one(5, 2**63 - 1, 2**63, ""),
                self.one(
                    self.duration(),
                    self.duration(),
                    "1us",
                    "1\u03bcs",
                    "1.s",
                    ".5s",
                    "1",
                ),
            ) + self.one(self.choice(["", " ", '"}']), "\n", ",", "x")

        return (
            self.choice(["", "INFO ", '{"msg":"'])
            + random_receipt()
            + self.one("", random_receipt())
        )
