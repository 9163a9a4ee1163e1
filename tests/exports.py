"""Helpers that build small CSV exports with flow meter headers and synthetic traffic."""

from pathlib import Path

FLOW_HEADER = "Flow ID, Source IP, Source Port, Destination IP, Timestamp,Protocol,Total Fwd Packet,Flow Bytes/s,Note,Label,Label"
SESSION_HEADER = (
    "generated,appName,totalSourceBytes,totalDestinationPackets,totalSourcePackets,sourcePayloadAsBase64,"
    "sourcePayloadAsUTF,destinationPayloadAsBase64,direction,sourceTCPFlagsDescription,destinationTCPFlagsDescription,"
    "source,protocolName,sourcePort,destination,destinationPort,startDateTime,stopDateTime,Label"
)


def make_flow_lines(n_flows: int = 60, late_packets: int = 5) -> list[str]:
    """Generate CSV lines at three flows per minute. The last 20% have a packet count of ``late_packets``."""
    lines = []
    for i in range(n_flows):
        timestamp = f"13/6/2024 {i // 180}:{i // 3 % 60:02d}:{9 - i % 3:02d}"
        packets = i % 7 if 5 * i < 4 * n_flows else late_packets
        rate = ("1e3", "Infinity", "N/A", "inf", "2.5")[i % 5]
        label = "Scan" if i % 4 == 0 else "Benign"
        lines.append(
            f"{i},10.0.{i % 4}.1,{1020 + i % 8},10.1.0.{i % 3},{timestamp},6,{packets},{rate},n{i},{label},{i}"
        )
    return lines


def write_flow_export(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join([FLOW_HEADER, *lines, ""]).encode())
    return str(path)


def write_session_folder(folder: Path, days: range = range(9, 16)) -> str:
    """Write one CSV per day with five sessions, latest first. Only June 12 (the fourth default day) has attacks."""
    folder.mkdir()
    for day in days:
        lines = [
            f'x,Web,{day * 10 + i},2,{i},QUJD,"line\n""{i}""",,in,"S,A",A,10.0.0.{i},tcp,80,10.0.0.9,443,'
            f"6/{day}/2010 9:0{4 - i},6/{day}/2010 9:06,{'Attack' if day == 12 else 'Normal'}"
            for i in range(5)
        ]
        (folder / f"siteJun{day}.csv").write_text("\n".join([SESSION_HEADER, *lines]))
    return str(folder)
