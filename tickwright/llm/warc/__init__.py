"""ZIP-packaged web archives with a WACZ-style layout, read by byte range."""
