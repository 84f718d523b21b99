"""Historical analysis of careers, circuits, pace, the teammate network and driver ratings."""
