"""Tables that are kept current while deliveries stream in."""
