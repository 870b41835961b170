"""Regular expressions (Java syntax) for the raw log formats."""

# Strict access-log line, anchored at the first character:
# IP - - [TIME] "METHOD URL HTTP/V" STATUS SIZE "REFERRER" "AGENT"
# groups: ip, time, method, url, version, status, size, referrer, agent.
ACCESS_STRICT = (r'^([\d.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/([^"]+)" '
                 r'(\d{3}) (\d+) "([^"]*)" "([^"]+)"')

# Access-log record as found anywhere in the shipped text (first match wins):
# groups: ip, time, method, request, status, size, referrer, agent.
ACCESS_LOOSE = (r'(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" '
                r'(\d{3}) (\d+) "([^"]*)" "([^"]+)"')

# Database general-log record: groups ts, thread id, command, argument.
DB_GENERAL = r'(\S+T\S+Z)\s+(\d+)\s+(\S+)\s+(.*)'

# ICMP echo capture line (optionally dated). Groups: date, time of day,
# source, destination, echo type, id, seq, length.
ICMP_ECHO = (r'^(?:(\d{4}-\d{2}-\d{2}) )?(\d{2}:\d{2}:\d{2}(?:\.\d+)?) IP (\S+) > (.+?): '
             r'ICMP echo (request|reply), id (\d+), seq (\d+), length (\d+)')

IPV4 = r'^\d+\.\d+\.\d+\.\d+$'

# First dotted quad in a text (the client of a web feature line).
DOTTED_QUAD = r'(\d+\.\d+\.\d+\.\d+)'

# Whitespace as Python's str.split() / str.strip() see it (ASCII whitespace,
# the information separators and the Unicode space characters).
PY_WS_CHARS = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PY_WS = f"[{PY_WS_CHARS}]"

# Allow-listed database statement: a user lookup by numeric id.
ALLOWED_LOOKUP = r"^SELECT \* FROM users WHERE id\s*=\s*\d+\z"

# Flat database line: ISO-8601 timestamp token, one space, the statement.
FLAT_DB = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) "
           r"((?s).*)$")

# Flat web line: ip, two-token time, method, url, version, status, size,
# referrer, then the agent taking the rest.
FLAT_WEB = r"^(\S+) (\S+ \S+) (\S+) (\S+) (\S+) (\d+) (\d+) (\S+) ((?s).*)$"
