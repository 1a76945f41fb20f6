"""DataFrame-to-DataFrame operators of the order pipeline, usable with ``df.transform``."""
