"""Storage layer: scratch storage, versioned tables and the workspace that groups them."""
