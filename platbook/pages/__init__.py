"""Parsing of stored parcel page captures into panels, cells and fields, yielding a record or a reject per key."""
