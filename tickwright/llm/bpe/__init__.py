"""Byte-pair encoding that encodes text shared between documents only once."""
