"""Site, author and content analytics beyond the three core reports."""
