"""Company graph analytics: ownership chains, shared partners, economic groups and communities."""
