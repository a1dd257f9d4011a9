"""Test every named query against plain SQL or a brute-force reference model on each dataset."""
