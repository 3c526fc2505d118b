from tractloom.cli import main

raise SystemExit(main())
