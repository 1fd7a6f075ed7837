"""Jobs for leaf areas, merger chains and remapping facts to different boundaries."""
