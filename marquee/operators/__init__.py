"""DataFrame-to-DataFrame transformations. I/O is handled by ``marquee.plans``."""
