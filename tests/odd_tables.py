"""Generate small raw tables of edge-case rows. All traffic and data corruption is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MEASURES = (
    "protocol flow_duration total_fwd_packets total_bwd_packets fwd_bytes bwd_bytes fwd_len_max fwd_len_mean"
    " bwd_len_max bwd_len_mean bytes_per_s packets_per_s gap_mean fwd_header_len syn_count rst_count urg_count"
    " down_up_ratio ack_pct init_window clock_skew rtt_ms idle_mean sample_rate"
).split()

# Ten minutes before the daylight saving time gap in New York.
START_TIME = datetime(2024, 3, 10, 1, 50)

EDGE_CASE_ADDRESSES = [
    None,
    "",
    " ",
    "nan",
    "010.0.01.20",
    "10.7",
    "10..3.4",
    "fe80::1",
    "FE80::1",
    'a,"b"',
    "::1\u2003",
]
EDGE_CASE_LABELS = [
    None,
    "",
    "\t",
    "NONE",
    "nan",
    "benign",
    " Benign\u00a0",
    "Scan\n",
    'Odd, "one"',
    "\U0001f6f0",
    "\uff5e",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "?",
    "31/02/2024 1:00",
    "10/3/2024 24:00",
    "10/3/2024 13:00:00 PM",
    "2024-03-10",
    "1/1/24 1:00",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -3e9]

_INTEGER_COLUMNS = set(
    "row_id record_id line_id file_id src_port dst_port protocol src_packets dst_packets".split()
)
_DOUBLE_COLUMNS = {
    *MEASURES,
    "src_bytes",
    "dst_bytes",
    "byte_ratio",
    "retry_rate",
} - _INTEGER_COLUMNS
_OTHER_COLUMN_TYPES = {
    "exported_at": pa.timestamp("us"),
    "header_bytes": pa.binary(),
    "line_bytes": pa.binary(),
}


def write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    def get_column_type(column: str) -> pa.DataType:
        if column in _INTEGER_COLUMNS:
            return pa.int64()
        return (
            pa.float64()
            if column in _DOUBLE_COLUMNS
            else _OTHER_COLUMN_TYPES.get(column, pa.string())
        )

    schema = pa.schema([(column, get_column_type(column)) for column in rows[0]])
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all seven tables, each skewed so that one window and one host account for about a third of the rows."""
    generator = _RowGenerator(seed)
    tables = {
        "net_flows": generator.export(240, 45, 20),
        "tunnel_flows": [
            row | {"label_1": "Chat"} for row in generator.export(420, 75, 60)
        ],
        "flow_feed": generator.feed(),
        **generator.captures(),
        **generator.sessions(),
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        write_table(output_dir, name, rows)


class _RowGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_rate=0.1):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def address(self) -> str | None:
        host = self.mostly(
            f"10.0.{self.randrange(40)}.{self.randrange(2)}", ["10.0.0.1"], 1 / 3
        )
        return self.mostly(host, EDGE_CASE_ADDRESSES)

    def moment(self, n_windows: int, window_seconds: int) -> datetime:
        window = self.mostly(self.randrange(n_windows), [n_windows // 2], 1 / 3)
        return START_TIME + timedelta(
            seconds=3 * window * window_seconds
            + self.choice([0, 1, window_seconds - 1])
        )

    def day_first(self, time: datetime) -> str | None:
        date = f"{time.day}/{time.month}/{time.year}"
        variants = [
            f"{time:%d/%m/%Y %I:%M:%S %p}",
            f"{date} {time:%I:%M:%S %p} ".lower(),
            f"\t{time:%Y-%m-%d %H:%M:%S}",
        ]
        outliers = ["1/1/1900 12:00:00 AM", "31/12/2999 12:59:59 PM", "9/3/2024 0:00"]
        return self.mostly(
            self.choice([*variants, f"{date} {time.hour}:{time:%M:%S}"]),
            EDGE_CASE_TIMESTAMPS + outliers,
        )

    def flow(self, time: datetime) -> dict:
        label = self.mostly("Benign", ["Scan", "Flood", "Flood", "Worm"], 0.4)
        measures = {
            name: self.mostly(
                float(self.randrange(-20, 10 ** (1 + index % 4))), EDGE_CASE_NUMBERS
            )
            for index, name in enumerate(MEASURES)
        }
        return {
            "flow_id": self.choice([None, "#1"]),
            "src_ip": self.address(),
            "src_port": self.choice([None, -1, 80, 1023, 1024, 50000]),
            "dst_ip": self.address(),
            "dst_port": self.choice([None, 22, 443]),
            "time_text": self.day_first(time),
            **measures,
            "protocol": self.choice([None, 6, 17]),
            "urg_count": 500.0,
            "ack_pct": self.choice([3.0, 100.0]),
            "init_window": self.choice([200.0, math.inf]),
            "clock_skew": self.choice([math.inf, -math.inf]),
            "rtt_ms": self.choice([5.0, 9.0, None, math.inf, -math.inf]),
            "idle_mean": None,
            "sample_rate": 0.1,
            "label": self.mostly(label, EDGE_CASE_LABELS),
        }

    def export(self, n_rows: int, n_windows: int, window_seconds: int) -> list[dict]:
        flows = [
            self.flow(self.moment(n_windows, window_seconds)) for _ in range(n_rows)
        ]
        flows.append(flows[0] | {"label": "Untimed", "time_text": None})
        flows.append(flows[0] | {"label": "Mistimed", "time_text": "?"})
        flows += flows[:9]
        row_ids = self.sample(range(-(2**61), 2**61), len(flows))
        return [{"row_id": row_id} | flow for row_id, flow in zip(row_ids, flows)]

    def feed(self) -> list[dict]:
        rows = []
        for record_id in self.sample(range(10**12), 150):
            event_time = self.moment(60, 20)
            deadline = event_time.replace(
                second=event_time.second // 20 * 20
            ) + timedelta(seconds=620)
            before_event = event_time - timedelta(hours=1)
            after_deadline = deadline + timedelta(microseconds=1)
            exported_at = self.choice(
                [event_time, event_time, before_event, deadline, after_deadline]
            )
            flow = self.flow(event_time) | self.mostly(
                {}, [{"label": "Novel"}, {"dst_ip": f"172.16.{record_id % 5}.1"}]
            )
            rows.append({"record_id": record_id, "exported_at": exported_at} | flow)
        return rows + rows[:10] + [rows[20]] * 75

    def captures(self) -> dict[str, list[dict]]:
        long_header = "Flow ID, Source IP, Source Port, Destination IP, Timestamp, Total Fwd Packets, Len, Len,Gap (µs), Label"
        short_header = 'Label,Src IP,Dst IP,"Timestamp",Tot Fwd Pkts,"Size, in `bytes`",len,Vlan,Src Port,Never'
        headers = {
            "b day.csv": long_header,
            "A+50% [new] 10:00.csv": short_header,
            "_first.csv": long_header,
            "empty.csv": "Timestamp,Only Here",
            "no addresses.csv": "Timestamp,Label",
            "no time.csv": "Src IP,Dst IP,timestamp,Label",
            ".hidden.csv": long_header,
            "upper.CSV": long_header,
            "blank.csv": "",
        }
        files = [
            {
                "file_id": file_id,
                "file_name": name,
                "header_bytes": header.encode("latin-1"),
            }
            for file_id, (name, header) in enumerate(headers.items())
        ]
        lines = []
        for line_id in self.sample(range(10**9), 300):
            file_id = self.choice([0, 0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 4, 5, 6, 7, 99])
            line = (
                self.capture_line(short=file_id == 1)
                if file_id != 4
                else "1/1/2024 1:00,Lonely"
            )
            lines.append(
                {
                    "line_id": line_id,
                    "file_id": file_id,
                    "line_bytes": line.encode("latin-1", "replace"),
                }
            )
        for line_id, line in enumerate(
            ["Timestamp,Src IP,Dst IP,Label", "1/1/2024 1:00,a,b,Headless"], 10**9
        ):
            lines.append(
                {"line_id": line_id, "file_id": 8, "line_bytes": line.encode()}
            )
        return {"capture_files": files, "capture_lines": lines}

    def capture_line(self, short: bool) -> str:
        def make_numeric_field() -> str:
            edge_cases = [
                "",
                "N/A",
                "NaN",
                "null",
                "Infinity",
                "-inf",
                "+INF",
                " 7.\u00a0",
                ".5e3",
                '"12"',
            ]
            return self.mostly(str(self.randrange(300)), edge_cases, 0.3)

        def to_csv_field(value: str | None) -> str:
            value = value or ""
            return (
                '"' + value.replace('"', '""') + '"'
                if "," in value or self.random() < 0.1
                else value
            )

        other_labels = [
            "Web \x96 Café",
            'Flood, "slow"',
            "Scan",
            "Y,\r\nZ",
            "\u00a0Scan\r",
            "None",
            "nAn",
            " ",
        ]
        label = to_csv_field(self.mostly("ORDINARY", other_labels, 0.4))
        src_ip = to_csv_field(self.address())
        dst_ip = to_csv_field(self.address())
        time = to_csv_field(self.day_first(self.moment(40, 20)))
        port = self.choice(["80", "80.0", "50000", "0x1f90", "-", "1d", ""])
        if short:
            fields = [
                label,
                src_ip,
                dst_ip,
                time,
                make_numeric_field(),
                make_numeric_field(),
                make_numeric_field(),
                self.mostly("10", ["trunk"]),
                port,
            ]
        else:
            fields = [
                "id",
                src_ip,
                port,
                dst_ip,
                time,
                make_numeric_field(),
                make_numeric_field(),
                make_numeric_field(),
                make_numeric_field(),
                label,
                "surplus",
            ]
        return self.mostly(
            ",".join(fields), ["", ",,,", " ", ",".join(fields[:5]), 'x,"left open,1,2']
        )

    def sessions(self) -> dict[str, list[dict]]:
        file_names = [
            ".bJun9.csv",
            "a:Jun10.CSV",
            "Junk Jun11.csv",
            "Jun123.csv",
            "zJun13.csv",
            "Jun14 {x}.csv",
        ]
        file_names += ["Jun15.csv", "jun1.csv", "Jun2.csv.bak"]
        rows = []
        for row_id in self.sample(range(10**6), 360):
            file_id = self.choice([0, 0, 0, 1, 3, 3, 4, 4, 5, 5, 6, 7, 8, 99])
            start = self.moment(12, 60) + timedelta(
                days=self.mostly(file_id, [file_id - 1], 0.2)
            )
            rows.append(
                {"row_id": row_id, "file_id": file_id}
                | self.session(start, late=file_id > 3)
            )
        files = [
            {"file_id": file_id, "file_name": name}
            for file_id, name in enumerate(file_names)
        ]
        return {"session_files": files, "net_sessions": rows}

    def session(self, start: datetime, late: bool) -> dict:
        def format_month_first(time: datetime) -> str | None:
            unpadded = f"{time.month}/{time.day}/{time.year} {time.hour}:{time:%M}"
            variants = [unpadded, f" {time:%m/%d/%Y %H:%M:%S}", str(time)]
            return self.mostly(
                self.choice(variants),
                [None, "", "13/1/2024 1:00", "3/10/2024 1:00:00 PM"],
                0.04,
            )

        def make_payload() -> str | None:
            edge_cases = [
                None,
                None,
                "",
                "nan",
                " x",
                'say "a,b"\r\nend',
                "\\",
                "a\rb\n",
            ]
            edge_cases += ["\uff5e", "\U0001f6f0", "e\u0301", "é"]
            return self.mostly("x" * 70 + str(self.randrange(10**4)), edge_cases, 0.35)

        flags = [None, "", "S", "s", "S,A", "A,S", *(["R"] if late else [])]
        return {
            "created_text": None,
            "app_name": self.mostly(None, ["Web"]),
            "src_bytes": self.mostly(float(self.randrange(5000)), EDGE_CASE_NUMBERS),
            "dst_bytes": 1.0 if late else self.mostly(math.nan, [2.0]),
            "dst_packets": self.choice([None, 1, 7]),
            "src_packets": self.choice([None, 2, 300]),
            "src_payload_b64": self.choice([None, "", "QUJD", "QUJD" * 9000]),
            "src_payload_text": make_payload(),
            "dst_payload_b64": self.mostly(None, ["QQ=="]),
            "dst_payload_text": make_payload(),
            "direction": self.choice([None, "in-out", "out-in"]),
            "src_flags": self.choice(flags),
            "dst_flags": self.choice(flags),
            "src_ip": self.address(),
            "protocol_name": self.choice(
                [None, "tcp", "udp", *(["icmp"] if late else [])]
            ),
            "src_port": self.choice([None, 80, 1024]),
            "dst_ip": self.address(),
            "dst_port": 443,
            "start_text": format_month_first(start),
            "stop_text": format_month_first(
                start + timedelta(seconds=self.randrange(-90, 7200))
            ),
            "byte_ratio": self.mostly(self.random(), EDGE_CASE_NUMBERS),
            "retry_rate": None,
            "label": self.mostly(
                self.choice(["Normal", " NORMAL\u00a0"]),
                [None, "", "Attack"],
                0.2 if late else 0.5,
            ),
        }
