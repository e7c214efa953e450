"""Jobs that write data: the Bronze, Silver and Gold layers, the full refresh, report packs and incremental loads.

Jobs that accept ``strict`` raise on the first failed check when it is true. In report mode (``strict=False``),
they record the failure and continue.
"""
