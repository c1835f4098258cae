from firmlake.cli import main

raise SystemExit(main())
