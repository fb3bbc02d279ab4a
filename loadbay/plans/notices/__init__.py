"""Parse advance ship notices (ASNs) and reconcile shipments against them."""
