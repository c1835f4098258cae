"""ML and heuristic models for size codes, upgrades, company segments and shell companies."""
