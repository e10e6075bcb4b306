"""DataFrame operators: set folds, joins with checked broadcasts, species scoping and term links."""
